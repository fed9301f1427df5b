"""Genres and publishers that were entered twice under spellings of one name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from circula.functions.columns import broadcast_if_small
from circula.sources.tables import Lending

# Merged tables: (table, its id, its name).
MERGED = (("genres", "genre_id", "genre_name"), ("publishers", "publisher_id", "publisher_name"))


def same_spelling(name: str | None) -> str | None:
    """A name without case, outer white space, kinds of inner white space and Unicode composition."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", re.sub(r"\s+", " ", unicodedata.normalize("NFC", name)).strip().casefold())


@F.pandas_udf(StringType())
def _spelling(names: pd.Series) -> pd.Series:
    return names.map(same_spelling, na_action="ignore")


def kept_entries(lib: Lending, table: str, key: str, name: str) -> DataFrame:
    """entry_id and kept_id, the smallest id whose name is spelt the same. A missing name equals no other."""
    entries = lib.distinct(table, name).select(F.col(key).alias("entry_id"), _spelling(name).alias("spelling"))
    smallest = F.min("entry_id").over(Window.partitionBy("spelling"))
    return entries.select("entry_id", F.when(F.col("spelling").isNull(), F.col("entry_id")).otherwise(smallest).alias("kept_id"))


def catalogue_merges(lib: Lending) -> DataFrame:
    """table_name, entry_id, kept_id and books_moved, for each genre and publisher, merged or not."""
    merges = None
    for table, key, name in MERGED:
        books = lib.distinct("books", key).groupBy(F.col(key).alias("entry_id")).agg(F.count("*").alias("books"))
        moved = F.when(F.col("entry_id") != F.col("kept_id"), F.coalesce("books", F.lit(0))).otherwise(0).cast("long")
        part = (kept_entries(lib, table, key, name).join(books, "entry_id", "left")
                .select(F.lit(table).alias("table_name"), "entry_id", "kept_id", moved.alias("books_moved")))
        merges = part if merges is None else merges.unionByName(part)
    return merges


def merged_catalogue(lib: Lending, merges: DataFrame) -> Lending:
    """The tables with kept entries only, and books pointing to them. Books of a missing entry stay as they are."""
    books, kept = lib.rows("books"), {}
    for table, key, _ in MERGED:
        gone = merges.where((F.col("table_name") == table) & (F.col("entry_id") != F.col("kept_id"))).select(F.col("entry_id").alias(key), "kept_id")
        kept[table] = lib.rows(table).join(gone, key, "left_anti").select(*lib.table(table).columns)
        books = books.join(broadcast_if_small(gone), key, "left").withColumn(key, F.coalesce("kept_id", key)).drop("kept_id")
    return lib.replace(books=books.select(*lib.books.columns), **kept)


CATALOGUE_MERGES_SQL = r"""
WITH e AS (SELECT DISTINCT 'genres' AS table_name, genre_id AS entry_id, genre_name AS name FROM genres
           UNION ALL SELECT DISTINCT 'publishers', publisher_id, publisher_name FROM publishers),
s AS (SELECT *, lower(nfc_normalize(trim(regexp_replace(name, '[\s\x{85}\x{a0}\p{Z}]+', ' ', 'g')))) AS spelling FROM e),
k AS (SELECT table_name, entry_id, CASE WHEN name IS NULL THEN entry_id ELSE min(entry_id) OVER (PARTITION BY table_name, spelling) END AS kept_id FROM s),
b AS (SELECT DISTINCT * FROM books),
n AS (SELECT 'genres' AS table_name, genre_id AS entry_id, count(*) AS n FROM b GROUP BY ALL
      UNION ALL SELECT 'publishers', publisher_id, count(*) FROM b GROUP BY ALL)
SELECT table_name, entry_id, kept_id, CASE WHEN entry_id = kept_id THEN 0 ELSE coalesce(n, 0) END::BIGINT AS books_moved
FROM k LEFT JOIN n USING (table_name, entry_id)
"""
