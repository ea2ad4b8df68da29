"""DataFrame helpers shared by the corpus operators. They all run in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from fleetgauge.scaling.lookup import Directory, lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_text_columns(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the operators expect, plus any `extra_cols`."""
    return documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def document_key() -> Column:
    """Build a composite key of `doc_id` and a `content` hash to distinguish documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("content")
    )


def make_column_aliases(df: DataFrame) -> dict[str, str]:
    """Map positional aliases to the original column names. Aliasing the caller's columns avoids name collisions."""
    return {f"_{position}": name for position, name in enumerate(df.columns)}


def left_join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join `df` to `lookup_df`, matching `key` against its first column and adding its remaining columns.

    `df` may use any column names. Columns with the same name as an added column are replaced.
    """
    join_key, *added = lookup_df.columns
    aliases = make_column_aliases(df)
    retained = (
        col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in added
    )
    return lookup(
        df.select("*", key).toDF(*aliases, join_key), lookup_df, join_key, "left"
    ).select(*retained, *added)


def exclude_doc_ids(df: DataFrame, ids: Directory) -> DataFrame:
    """Anti-join `df` against `ids` on `doc_id`. The other columns of `df` may have any names."""
    aliases = make_column_aliases(df)
    keyed = df.select("*", col("doc_id").cast("bigint")).toDF(*aliases, ids.key)
    return ids.attach(keyed, "left_anti").select(*aliases).toDF(*df.columns)


def bounded_sample(df: DataFrame, max_rows: int, hash_col: str) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `hash_col`, a 64-bit hash. Prefiltering keeps the shuffle small."""
    fraction = min(1.0, (1.25 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(col(hash_col) <= (fraction - 0.5) * 2**64)
        .orderBy(hash_col)
        .limit(max_rows)
    )
