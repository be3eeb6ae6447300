"""Cluster rejected lines into a small set of producer error templates.

Applies frequent-word log clustering (Vaarandi, 2003) to the part of each line that explains its
rejection. Tokens that are frequent within a rejection reason form the template; the rest become
wildcards. Every step is a grouped count, which avoids pairwise comparison of lines.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.decoding import KNOWN_KEYS, decode_records
from pulselake.operators.validation import is_valid
from pulselake.sources.scratch import materialize

WILDCARD = "<*>"

_STRING = r'"(?:[^"\\\t]++|\\.)*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?|null|true|false"
_FIELDS = rf"(?:{_STRING}: ?(?:{_SCALAR})(?:, ?|(?=\}})))++"

# Substitutions applied in order to lines that are not JSON objects, to isolate the malformed part.
_PLACEHOLDERS = {
    "<fields>": _FIELDS,
    "<'fields'>": _FIELDS.replace('"', "'"),
    "<cut>": r'(?<=\{|<fields>)(?:"\w*+(?:"(?:: ?(?:"[^"]*+"?|[\w.-]*+))?)?)?\z',
}
_WORD_WITH_DIGIT = r"\b[^\W\d]*+\d[\w:.+/-]*+"
_TOKEN = r"(?s)<[\w']++>|[\p{L}_]++|.|\A\z"
_WILDCARD_RUN = r"<\*>(?: ?<\*>)++"


def cluster_rejected_lines(
    judged: DataFrame, min_share: float = 0.03, min_lines: int = 3
) -> DataFrame:
    """Return the line count, `producers` and latest example per `reason` and mined `template`.

    A token or template is retained if it occurs in at least `min_share` of its reason's lines and
    in at least `min_lines` lines. Unmatched lines are reclustered on their own, and a final pass
    applies only `min_lines`, so an error gets a template however small its share. Any remaining
    lines are grouped under `<*>`, so every rejected line is counted exactly once. In a template,
    `#` represents a word containing digits, `<fields>` well-formed JSON fields and `<cut>` a
    truncated ending. `producers` lists the non-null producers by descending line count.
    """
    rejected_df = decode_records(
        judged.filter(~is_valid()).select(
            "line_id", "producer", "received_at", "raw", "errors"
        )
    )
    lines_df = rejected_df.select(
        F.expr("array_join(errors, ', ') AS reason"),
        F.regexp_replace(_rejection_excerpt(), _WORD_WITH_DIGIT, "#").alias("template"),
        "producer",
        F.expr("1L AS line_count"),
        F.expr("received_at AS first_seen"),
        F.expr("struct(received_at, line_id, raw) AS newest"),
    )
    unmatched_df = materialize(_merge_patterns(lines_df, "producer"), "line-shapes")
    matched_dfs = []
    for share in (min_share, min_share, 0):
        templated_df = materialize(
            _with_supported_template(unmatched_df, share, min_lines), "line-templates"
        )
        matched_df = templated_df.filter("supported IS NOT NULL").withColumn(
            "template", F.col("supported")
        )
        matched_dfs.append(matched_df.select(unmatched_df.columns))
        unmatched_df = templated_df.filter("supported IS NULL").select(
            unmatched_df.columns
        )
    combined_df = reduce(
        DataFrame.union,
        matched_dfs,
        unmatched_df.withColumn("template", F.lit(WILDCARD)),
    )
    ranked_producers = "array_compact(sort_array(collect_list(struct(-line_count, producer))).producer)"
    patterns_df = _merge_patterns(
        _merge_patterns(combined_df, "producer"),
        also=[F.expr(f"{ranked_producers} AS producers")],
    )
    return patterns_df.selectExpr(
        "* EXCEPT (newest)",
        "newest.received_at AS last_seen",
        "newest.line_id AS example_line_id",
        "newest.raw AS example",
    )


def _with_supported_template(
    patterns_df: DataFrame, min_share: float, min_lines: int
) -> DataFrame:
    """Add `supported`: the pattern with rare tokens as wildcards, or null below minimum support."""
    min_support_df = patterns_df.groupBy("reason").agg(
        F.expr(f"greatest(sum(line_count) * {min_share}D, {min_lines}) AS support")
    )

    def find_frequent_values(df: DataFrame, key: str) -> DataFrame:
        counts_df = df.groupBy("reason", key).agg(
            F.expr("sum(line_count) AS line_count")
        )
        frequent_df = counts_df.join(min_support_df, "reason").filter(
            "line_count >= support"
        )
        return materialize(
            frequent_df.selectExpr("reason", key, f"{key} AS supported"), "frequent"
        )

    tokens = F.regexp_extract_all("template", F.lit(_TOKEN), 0)
    tokenized_df = _merge_patterns(patterns_df).withColumn("tokens", tokens)
    occurrences_df = tokenized_df.selectExpr(
        "*", "explode(array_distinct(tokens)) AS token"
    )
    vocabulary_df = find_frequent_values(occurrences_df, "token")
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "supported")))[
        "supported"
    ]
    generalized_template = F.regexp_replace(
        F.array_join(ordered_tokens, "", WILDCARD), _WILDCARD_RUN, WILDCARD
    )
    candidates_df = materialize(
        tokenized_df.withColumn("shape_key", F.xxhash64("template"))
        .selectExpr("*", "posexplode(tokens) AS (position, token)")
        .join(vocabulary_df, ["reason", "token"], "left")
        .groupBy("reason", "shape_key", "line_count")
        .agg(generalized_template.alias("general"))
        .filter(F.col("general") != WILDCARD),
        "general-shapes",
    )
    templates_df = candidates_df.join(
        find_frequent_values(candidates_df, "general"), ["reason", "general"]
    )
    keyed_df = patterns_df.withColumn("shape_key", F.xxhash64("template"))
    return keyed_df.join(
        templates_df.drop("general", "line_count"), ["reason", "shape_key"], "left"
    )


def _rejection_excerpt() -> Column:
    """Extract the part of a line that explains its rejection.

    For a JSON object, this is the invalid fields plus, if a field is missing, any unknown keys it
    may have been renamed to. For other text, it is everything except the well-formed fields.
    """
    field_name = "if(key = 'event_ts', 'timestamp', key)"
    invalid_fields = F.expr(f"""
        transform(
            filter(
                array_sort(map_keys(record)),
                key -> exists(errors, error -> startswith(error, {field_name} || ':'))
            ),
            key -> key || '=' || to_json(record[key])
        )""")
    unknown_keys = F.array_sort(
        F.array_except(F.map_keys("record"), F.lit(list(KNOWN_KEYS)))
    )
    rename_candidates = F.when(
        F.expr("exists(errors, error -> endswith(error, ':missing'))"),
        F.transform(unknown_keys, lambda key: F.concat(F.lit("+"), key)),
    )
    object_excerpt = F.nullif(
        F.concat_ws(" ", invalid_fields, rename_candidates), F.lit("")
    )
    text_excerpt = F.col("raw")
    for placeholder, pattern in _PLACEHOLDERS.items():
        text_excerpt = F.regexp_replace(text_excerpt, pattern, placeholder)
    return F.when(F.isnull("record"), text_excerpt).otherwise(
        F.coalesce(object_excerpt, F.lit("{<fields>}"))
    )


def _merge_patterns(
    patterns_df: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    return patterns_df.groupBy("reason", "template", *keys).agg(
        F.expr("sum(line_count) AS line_count"),
        *also,
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(newest) AS newest"),
    )
