"""Declared schemas and integrity rules of the seven lending tables.

Keys are BIGINT (widened from INT so that ids never overflow at scale).
Money is DECIMAL(10,2) as stored; the declared column type of a fine amount
is DECIMAL(8,2), which the type-bounds check enforces separately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Default reporting day: the extract date of the lending records.
AS_OF = dt.date(2026, 8, 5)

# Lending term in days, and the fine per day past the due date.
LOAN_TERM_DAYS = 14
FINE_PER_DAY = "10.00"

# The three loan statuses the schema allows.
LOAN_STATUSES = ("active", "returned", "overdue")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "authors": _struct(
        ("author_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("country", T.StringType()),
        ("birth_year", T.IntegerType()),
    ),
    "genres": _struct(
        ("genre_id", T.LongType()),
        ("genre_name", T.StringType()),
    ),
    "publishers": _struct(
        ("publisher_id", T.LongType()),
        ("publisher_name", T.StringType()),
        ("country", T.StringType()),
    ),
    "books": _struct(
        ("book_id", T.LongType()),
        ("title", T.StringType()),
        ("author_id", T.LongType()),
        ("genre_id", T.LongType()),
        ("publisher_id", T.LongType()),
        ("publish_year", T.IntegerType()),
        ("isbn", T.StringType()),
        ("total_copies", T.IntegerType()),
    ),
    "readers": _struct(
        ("reader_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("registration_date", T.DateType()),
    ),
    "loans": _struct(
        ("loan_id", T.LongType()),
        ("book_id", T.LongType()),
        ("reader_id", T.LongType()),
        ("loan_date", T.DateType()),
        ("due_date", T.DateType()),
        ("return_date", T.DateType()),
        ("status", T.StringType()),
    ),
    "fines": _struct(
        ("fine_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("amount", T.DecimalType(10, 2)),
        ("issued_date", T.DateType()),
        ("paid", T.BooleanType()),
    ),
}

# Tables in load order: parents before children.
TABLES: tuple[str, ...] = ("authors", "genres", "publishers", "books", "readers", "loans", "fines")

# Primary key of each table (its first column).
KEYS: dict[str, str] = {t: SCHEMAS[t].fields[0].name for t in TABLES}

# Columns the schema declares NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "authors": ("author_id", "first_name", "last_name"),
    "genres": ("genre_id", "genre_name"),
    "publishers": ("publisher_id", "publisher_name"),
    "books": ("book_id", "title", "author_id", "genre_id", "publisher_id", "total_copies"),
    "readers": ("reader_id", "first_name", "last_name", "registration_date"),
    "loans": ("loan_id", "book_id", "reader_id", "loan_date", "due_date", "status"),
    "fines": ("fine_id", "loan_id", "amount", "issued_date", "paid"),
}

# Columns that must hold unique values: every primary key and the genre name.
UNIQUE: tuple[tuple[str, str], ...] = (
    ("authors", "author_id"),
    ("genres", "genre_id"),
    ("genres", "genre_name"),
    ("publishers", "publisher_id"),
    ("books", "book_id"),
    ("readers", "reader_id"),
    ("loans", "loan_id"),
    ("fines", "fine_id"),
)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("books", "author_id", "authors", "author_id"),
    ("books", "genre_id", "genres", "genre_id"),
    ("books", "publisher_id", "publishers", "publisher_id"),
    ("loans", "book_id", "books", "book_id"),
    ("loans", "reader_id", "readers", "reader_id"),
    ("fines", "loan_id", "loans", "loan_id"),
)

# Declared text lengths in characters (NVARCHAR limits of the schema).
MAX_LENGTH: tuple[tuple[str, str, int], ...] = (
    ("authors", "first_name", 50),
    ("authors", "last_name", 50),
    ("authors", "country", 50),
    ("genres", "genre_name", 50),
    ("publishers", "publisher_name", 100),
    ("publishers", "country", 50),
    ("books", "title", 200),
    ("books", "isbn", 20),
    ("readers", "first_name", 50),
    ("readers", "last_name", 50),
    ("readers", "email", 100),
    ("readers", "phone", 20),
    ("loans", "status", 20),
)

# The declared fine amount type is DECIMAL(8,2): values must stay below this bound.
AMOUNT_LIMIT = 1_000_000

# Declared column defaults, applied only to columns a batch omits.
# A value of None stands for the reporting day (as_of).
DEFAULTS: dict[str, dict[str, object]] = {
    "books": {"total_copies": 1},
    "readers": {"registration_date": None},
    "loans": {"status": "active"},
    "fines": {"issued_date": None, "paid": False},
}


def column_names(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]
