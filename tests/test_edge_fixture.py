"""Nine hand-made loans with answers worked out by hand.

The rows are made up for the test. They hold a repeated title, a repeated
publisher name, two readers with the same name, a book never lent, a month
without loans, a return on the due date, and readers on both sides of each
tenure boundary (179/180, 364/365 and 729/730 days before the reporting day).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from circula.operators import reports
from circula.schema import SCHEMAS
from circula.sources.tables import Lending

D = dt.date.fromisoformat
AS_OF = D("2026-08-05")


@pytest.fixture(scope="module")
def lib(spark):
    rows = {
        "authors": [(1, "Анна", "Петрова", "Россия", 1950), (2, "Иван", "Орлов", None, None)],
        "genres": [(1, "Роман"), (2, "Детектив"), (3, "Поэзия")],
        "publishers": [(1, "Север", "Россия"), (2, "Север", None), (3, "Юг", "Россия"), (4, "Запад", "Россия")],
        "books": [(1, "Море", 1, 1, 1, 2000, None, 1), (2, "Море", 2, 2, 2, 2010, None, 5),
                  (3, "Лес", 1, 2, 3, 1999, None, 2), (4, "Тишина", 2, 3, 3, None, None, 1)],
        "readers": [(1, "Иван", "Иванов", None, None, D("2026-02-07")),
                    (2, "Иван", "Иванов", None, None, D("2026-02-06")),
                    (3, "Ольга", "Смирнова", None, None, D("2025-08-06")),
                    (4, "Пётр", "Волков", None, None, D("2025-08-05")),
                    (5, "Ян", "Котов", None, None, D("2024-08-06")),
                    (6, "Яна", "Котова", None, None, D("2024-08-05"))],
        "loans": [(1, 1, 1, D("2026-05-01"), D("2026-05-15"), D("2026-05-15"), "returned"),
                  (2, 1, 1, D("2026-05-10"), D("2026-05-24"), D("2026-05-26"), "returned"),
                  (3, 2, 2, D("2026-05-12"), D("2026-05-26"), D("2026-06-05"), "returned"),
                  (4, 3, 2, D("2026-05-31"), D("2026-06-14"), D("2026-06-11"), "returned"),
                  (5, 3, 3, D("2026-05-20"), D("2026-06-03"), D("2026-05-31"), "returned"),
                  (6, 3, 4, D("2026-07-01"), D("2026-07-15"), D("2026-07-16"), "returned"),
                  (7, 1, 3, D("2026-07-21"), D("2026-08-04"), None, "overdue"),
                  (8, 2, 5, D("2026-07-22"), D("2026-08-05"), None, "active"),
                  (9, 2, 4, D("2026-07-02"), D("2026-07-16"), D("2026-07-21"), "returned")],
        "fines": [(1, 2, Decimal("20.00"), D("2026-05-26"), False), (2, 3, Decimal("100.00"), D("2026-06-05"), False),
                  (3, 6, Decimal("10.00"), D("2026-07-16"), True), (4, 9, Decimal("50.00"), D("2026-07-21"), False)],
    }
    return Lending(**{t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()})


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports(lib):
    assert rows(reports.top_books(lib)) == [("Море", 6), ("Лес", 3)]
    assert rows(reports.genre_popularity(lib)) == [("Детектив", 6), ("Роман", 3)]
    assert rows(reports.top_readers(lib)) == [(1, "Иван Иванов", 2), (2, "Иван Иванов", 2),
                                              (3, "Ольга Смирнова", 2), (4, "Пётр Волков", 2), (5, "Ян Котов", 1)]
    assert rows(reports.overdue_rate(lib)) == [(4, 7, Decimal("57.14"))]
    assert rows(reports.avg_days_held(lib)) == [(15,)]
    assert rows(reports.monthly_loans(lib)) == [("2026-05", 5), ("2026-07", 4)]
    assert rows(reports.never_loaned_books(lib)) == [("Тишина", None)]
    assert rows(reports.unpaid_fines(lib)) == [("Иван Иванов", Decimal("120.00")), ("Пётр Волков", Decimal("50.00"))]
    assert rows(reports.publisher_book_counts(lib)) == [("Север", 2), ("Юг", 2)]
    assert sorted(rows(reports.monthly_reader_rank(lib))) == sorted([
        ("Иван Иванов", "2026-05", 2, 1), ("Иван Иванов", "2026-05", 2, 1), ("Ольга Смирнова", "2026-05", 1, 3),
        ("Пётр Волков", "2026-07", 2, 1), ("Ольга Смирнова", "2026-07", 1, 2), ("Ян Котов", "2026-07", 1, 2)])
    assert rows(reports.cumulative_loans(lib)) == [("2026-05", 5, 5), ("2026-07", 4, 9)]
    assert rows(reports.reader_tenure_segments(lib, AS_OF)) == [
        ("1-2 года", 2), ("6-12 мес", 2), ("более 2 лет", 1), ("до 6 мес", 1)]
    assert rows(reports.reliable_readers(lib)) == [(3, "Ольга Смирнова", 1)]
    assert rows(reports.avg_fine_by_genre(lib)) == [("Детектив", Decimal("53.333333"), 3),
                                                    ("Роман", Decimal("20.000000"), 1)]
