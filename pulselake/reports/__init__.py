"""Read-only analyses of feed quality, delivery, service health, users and API traffic."""
