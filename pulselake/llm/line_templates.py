"""Dropping boilerplate lines by the templates they follow, with built-in functions only.

Lines are parsed as a log parser would, through a tree of fixed depth:

1. Tokens with a digit, `@` or `/` are variable from the start: numbers, dates, addresses, paths.
2. The token count and the leading tokens choose the line's leaf.
3. Within a leaf, a token that is rare at its position, compared with the line's usual tokens, is a
   variable field too. What remains is the line's template.

A sequential parser's templates depend on the order of the lines. Here they follow from counts over
the whole corpus, so they do not depend on partitioning, and no leaf is ever gathered in one task.
Counts are stored before they are joined back, which lets adaptive execution split a common line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.frames import bind_once, text_key, with_struct_fields, join_findings
from pulselake.llm.steps import in_steps, stored, materialize_lookup

VARIABLE = "<*>"

_IRREGULAR_WHITESPACE = r"[\x09-\x0D]|  "
_VARIABLE_MARK = "[0-9@/]"
_VARIABLE_TOKEN = "(?<![^ ])[^ 0-9@/]*+[0-9@/][^ ]*+"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How lines are parsed, and in how many documents a template counts as recurring.

    Fields are generalised only in a line that keeps `similarity` of its tokens, among them two
    beyond the `leading_tokens`. Otherwise unrelated sentences that begin alike would match.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5


def drop_recurring_lines(
    documents: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove the `recurring_lines` from `text`; add their numbers as `dropped`, and `n_lines`.

    With `keep_first`, a template stays in the document with the smallest id that has it, so a
    text that was merely copied often survives once. Other lines stay byte for byte. `n_lines`
    counts the lines before: one in an empty text, none in a null text, which stays null. Texts
    of any length are cleaned whole, and a repeated row is cleaned alike each time. Columns of the
    two new names are replaced, and an empty table stays empty.
    """

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), "dropped")
        return F.struct(
            F.array_join(F.transform(kept, lambda number: lines[number]), "\n").alias(
                "text"
            ),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        )

    marked = join_findings(
        documents, _dropped_lines(documents, tree, keep_first), "dropped"
    )
    return with_struct_fields(marked, bind_once(F.split("text", "\n"), without_dropped))


def find_recurring_lines(
    documents: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """The lines whose template stands in at least `tree.min_documents` documents.

    Each has `doc_id`, `text_key`, `line_no` (from 0), its `template`, the number of `documents`
    with that template and the smallest of their ids, `first_holder`. Lines end at line feeds,
    tokens at ASCII white space. Blank lines have no template. Documents are counted by distinct
    id: a repeated row counts once, and a row without an id loses lines but is not counted.
    """
    lines = stored(_parse_lines(documents, tree), "parsed-lines")
    general = stored(
        _generalise(_get_candidate_forms(lines, tree), tree), "line-templates"
    )
    templated = lines.join(general, "form_key", "left").withColumns(
        {
            "template": F.coalesce("template", "form"),
            "template_key": F.coalesce("template_key", "form_key"),
        }
    )
    spread = templated.groupBy("template_key").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.min("doc_id").alias("first_holder"),
    )
    recurring = stored(
        spread.filter(F.col("documents") >= tree.min_documents), "recurring"
    )
    return templated.join(recurring, "template_key").select(
        "doc_id", "text_key", "line_no", "template", "documents", "first_holder"
    )


@in_steps
def _dropped_lines(
    documents: DataFrame, tree: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    lines = find_recurring_lines(documents, tree)
    if keep_first:
        lines = lines.filter(~F.col("doc_id").eqNullSafe(F.col("first_holder")))
    numbers = F.sort_array(F.collect_set("line_no")).alias("dropped")
    return lines.groupBy("doc_id", "text_key").agg(numbers)


def _parse_lines(documents: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each line's `form`, which is its tokens with the obvious variables masked, and its leaf."""

    def masked(tokens: Column) -> Column:
        form = F.regexp_replace(tokens, _VARIABLE_TOKEN, VARIABLE)
        # A row of bare numbers has no wording to recur, so only its exact copies match it.
        return F.when(
            tokens.rlike(_VARIABLE_MARK) & form.rlike(r"\p{L}"), form
        ).otherwise(tokens)

    line, form = F.col("line"), F.col("form")
    tidy = F.when(
        line.rlike(_IRREGULAR_WHITESPACE), F.regexp_replace(line, r"\s+", " ")
    ).otherwise(line)
    lines = documents.select("doc_id", text_key().alias("text_key"), "text").select(
        "doc_id",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    forms = with_struct_fields(
        lines, F.struct(bind_once(F.trim(tidy), masked).alias("form"))
    ).filter(form != "")
    gaps = F.octet_length(form) - F.octet_length(F.replace(form, F.lit(" ")))
    leaf = F.xxhash64(gaps, F.substring_index(form, " ", tree.leading_tokens))
    return forms.drop("line").withColumns({"leaf": leaf, "form_key": F.xxhash64(form)})


def _get_candidate_forms(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """The distinct forms of those leaves that have enough differing lines to generalise."""
    leaves = lines.groupBy("leaf").agg(
        F.count("*").alias("lines"),
        (F.min("form_key") < F.max("form_key")).alias("differ"),
    )
    busy = leaves.filter(
        F.col("differ") & (F.col("lines") >= tree.min_documents)
    ).select("leaf")
    members = lines.join(materialize_lookup(busy, "busy-leaves"), "leaf", "left_semi")
    forms = members.groupBy("leaf", "form_key", "form").agg(F.count("*").alias("lines"))
    return stored(forms, "busy-forms")


def _generalise(forms: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """The `template` of each form that has enough usual tokens for its rare ones to be fields."""
    slots = forms.select(
        "*", F.posexplode(F.split("form", " ")).alias("position", "token")
    )
    slots = slots.withColumn("slot", F.xxhash64("leaf", "position", "token"))
    counts = slots.groupBy("slot").agg(F.sum("lines").alias("support"))
    common = stored(
        counts.filter(F.col("support") >= tree.min_documents), "common-tokens"
    )
    token = F.struct(
        "position", "token", F.coalesce("support", F.lit(0)).alias("support")
    )
    supported = (
        slots.join(common, "slot", "left")
        .groupBy("form_key")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
    )

    def wording(usual: Column) -> Column:
        words = F.transform(
            "tokens",
            lambda t: F.when(2 * t["support"] > usual, t["token"]).otherwise(VARIABLE),
        )
        return F.when(usual > 0, F.array_join(words, " "))

    needed = F.greatest(
        F.ceil(F.size("tokens") * tree.similarity), F.lit(tree.leading_tokens + 2)
    )
    usual_support = F.get(
        F.sort_array("tokens.support", asc=False), (needed - 1).cast("int")
    )
    worded = with_struct_fields(
        supported, F.struct(bind_once(usual_support, wording).alias("template"))
    )
    return worded.filter(F.col("template").isNotNull()).select(
        "form_key", "template", F.xxhash64("template").alias("template_key")
    )
