"""Line deduplication with a log-template parse tree, implemented with DataFrame functions only.

As in the Drain log parser (He et al., ICWS 2017), a fixed-depth tree assigns lines to leaves by token count and
leading tokens, and the variable tokens in each leaf are replaced with wildcards to form templates. Here, variable
tokens are identified from corpus-wide token frequencies, so the result is independent of line order. Skewed leaves
are only aggregated or joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import any_of
from tillhouse.llm.tables import temp_column_name
from tillhouse.operators.joins import join_lookup
from tillhouse.session import ScratchSpace, materialize

WILDCARD = "<*>"


def template_lines(
    documents: DataFrame,
    *,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
) -> DataFrame:
    """Find lines in `documents` (doc_id, text) whose template occurs in at least `min_documents` distinct texts.

    Lines are split on line feeds and tokens on ASCII whitespace; blank lines have no template. Tokens containing a
    digit are always masked. A token's frequency is its number of occurrences at the same position in the same leaf,
    counting each distinct line once per text. A line's support is the frequency reached by a `similarity` fraction
    of its tokens, and tokens below that frequency are also masked. A template with wildcards must contain a letter,
    so purely numeric rows are not matched.

    Identical texts count once, since whole-document copies are handled by document deduplication. Returns text_key
    (MD5 of the text), line_no (zero-based), template, n_documents and is_first (true for the text with the lowest
    doc_id).
    """
    lines = documents.select("doc_id", _text_key().alias("text_key"), "text").select(
        "doc_id",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = _with_leaf_key(lines.filter(F.col("line").rlike(r"\S")), leading_tokens)
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(F.count_distinct("text_key").alias("n"))
        .filter(F.col("n") >= min_documents)
    )

    with ScratchSpace(documents.sparkSession, "line-templates") as scratch:
        candidates = scratch.store(
            join_lookup(lines, frequent_leaves.select("leaf"), ["leaf"], "inner")
            .withColumn(
                "line", F.array_join(_mask_numeric_tokens(F.split("line", " ")), " ")
            )
            .groupBy("text_key", "line_no", "leaf", "line")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("line_key", F.xxhash64("line"))
        )
        templates = _extract_templates(candidates, min_documents, similarity)
        parsed_lines = scratch.store(
            join_lookup(
                candidates.drop("line"), templates, ["leaf", "line_key"], "inner"
            )
        )
        frequent_templates = (
            parsed_lines.groupBy("template", "text_key")
            .agg(F.min("doc_id").alias("doc_id"))
            .groupBy("template")
            .agg(
                F.count("*").alias("n_documents"),
                F.min(F.struct("doc_id", "text_key")).alias("first"),
            )
            .filter(F.col("n_documents") >= min_documents)
        )
        is_first = (F.col("text_key") == F.col("first.text_key")).alias("is_first")
        matches = join_lookup(parsed_lines, frequent_templates, ["template"], "inner")
        return materialize(
            matches.select("text_key", "line_no", "template", "n_documents", is_first),
            "template-lines",
        )


def drop_template_lines(
    documents: DataFrame, *, keep_first: bool = False, **template_options: float
) -> DataFrame:
    """Remove the lines matched by `template_lines`, called with `template_options`, from each text.

    With `keep_first`, the first text containing a template keeps its matching lines, so no template is lost entirely.
    All rows and other columns are preserved. The text column holds the remaining lines, and n_lines and n_dropped are
    added, overwriting any existing columns with those names. Null text stays null and has zero lines. Identical
    texts produce identical results.
    """
    key_col = temp_column_name()
    dropped_col = temp_column_name()
    lines_col = temp_column_name()
    matches = template_lines(documents, **template_options)
    lines_to_drop = (matches.filter("NOT is_first") if keep_first else matches).groupBy(
        F.col("text_key").alias(key_col)
    )
    lines_to_drop = lines_to_drop.agg(F.collect_list("line_no").alias(dropped_col))
    joined = join_lookup(
        documents.withColumn(key_col, _text_key()), lines_to_drop, [key_col], "left"
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": F.when(F.isnull(dropped_col), F.col("text")).otherwise(cleaned_text),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    return (
        joined.withColumn(lines_col, F.split("text", "\n"))
        .withColumns(output_columns)
        .drop(key_col, dropped_col, lines_col)
    )


def _with_leaf_key(lines: DataFrame, leading_tokens: int) -> DataFrame:
    """Normalise whitespace in each line and add a `leaf` column with the hash of its parse tree path.

    This runs on every line in the corpus, so it counts spaces instead of tokenising the whole line, and applies the
    whitespace regex only to the few lines that need it.
    """
    has_irregular_whitespace = any_of(
        [F.col("line").contains(separator) for separator in ("  ", *"\t\v\f\r")]
    )
    normalised = F.trim(
        F.when(
            has_irregular_whitespace, F.regexp_replace("line", r"\s+", " ")
        ).otherwise(F.col("line"))
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    prefix_tokens = _mask_numeric_tokens(
        F.split(F.substring_index("line", " ", leading_tokens), " ")
    )
    return lines.withColumn("line", normalised).withColumn(
        "leaf", F.xxhash64(n_spaces, prefix_tokens)
    )


def _extract_templates(
    lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Return the template of each distinct line whose support is at least `min_documents`."""
    tokens = (
        lines.groupBy("leaf", "line_key", "line")
        .agg(F.count_distinct("text_key").alias("texts"))
        .select(
            "leaf",
            "line_key",
            "texts",
            F.posexplode(F.split("line", " ")).alias("position", "token"),
        )
    )
    join_keys = ["leaf", "position", "token"]
    token_counts = join_lookup(
        tokens,
        tokens.groupBy(join_keys).agg(F.sum("texts").alias("n")),
        join_keys,
        "inner",
    )
    min_matching_tokens = F.greatest(
        F.ceil(F.size("tokens") * similarity - 1e-9), F.lit(1)
    ).cast("int")

    def mask_rare_token(token: Column) -> Column:
        return F.when(token["n"] >= F.col("support"), token["token"]).otherwise(
            WILDCARD
        )

    return (
        token_counts.groupBy("leaf", "line_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "token", "n"))).alias(
                "tokens"
            )
        )
        # Explode a single-element array so the optimiser doesn't inline the expression and recompute it per token.
        .withColumn(
            "support",
            F.explode(
                F.slice(F.sort_array("tokens.n", asc=False), min_matching_tokens, 1)
            ),
        )
        .filter(F.col("support") >= min_documents)
        .select(
            "leaf",
            "line_key",
            F.array_join(F.transform("tokens", mask_rare_token), " ").alias("template"),
        )
        .filter(
            ~F.col("template").contains(WILDCARD) | F.col("template").rlike(r"\p{L}")
        )
    )


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _mask_numeric_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens, lambda token: F.when(token.rlike("[0-9]"), WILDCARD).otherwise(token)
    )
