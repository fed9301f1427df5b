"""Loans marked overdue in a stream, day by day and in larger steps."""

import datetime as dt

import pytest

from circula.streaming.overdue import LOAN_EVENTS, RETURN_EVENTS, run_overdue_loans


def day(n):
    return dt.date(2026, 3, 1) + dt.timedelta(n)


# Made-up loans: returned in time, on the due date, a day late, never, without a due date, due before lent, returned before lent.
LOANS = [(1, 5, day(0), day(3)), (2, 5, day(0), day(3)), (3, 6, day(1), day(3)), (4, 6, day(1), day(4)), (5, 6, day(1), None),
         (6, 7, day(2), day(1)), (7, 7, day(3), day(5)), (8, 7, day(6), day(7)), (9, 7, day(6), day(8))]
RETURNS = [(1, day(2)), (2, day(3)), (3, day(4)), (7, day(1)), (6, day(7))]


def marked_after(spark, folder, stops, copies=1):
    """What is marked after each stop; rows arrive `copies` times, the later ones with the next stop."""
    results, after = [], day(-1)
    for stop in stops:
        for name, schema, rows, at in (("loans", LOAN_EVENTS, LOANS, 2), ("returns", RETURN_EVENTS, RETURNS, 1)):
            new = [r for r in rows if after < r[at] <= stop] * copies + [r for r in rows if r[at] <= after] * (copies - 1)
            clock = (None, None, stop, None) if name == "loans" else (None, stop)
            spark.createDataFrame(new + [clock], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}_in")
        streams = [spark.readStream.schema(schema).parquet(f"{folder}/{name}_in") for name, schema in (("loans", LOAN_EVENTS), ("returns", RETURN_EVENTS))]
        results.append(sorted(tuple(r) for r in run_overdue_loans(*streams, f"{folder}/out").collect()))
        after = stop
    return results


def by_hand(today):
    back = {loan: at for loan, at in RETURNS if at <= today}
    return [(loan, reader, due + dt.timedelta(1), back.get(loan)) for loan, reader, lent, due in LOANS
            if due and lent <= today and due < today and not (loan in back and back[loan] <= due)]


@pytest.mark.parametrize("stops,copies", [([3, 4, 5, 8], 1), ([4, 8], 2), ([8], 1)])
def test_marked_once_when_the_day_comes(spark, tmp_path, stops, copies):
    stops = [day(n) for n in stops]
    assert marked_after(spark, tmp_path, stops, copies) == [by_hand(s) for s in stops]


def test_no_state_is_kept_for_each_loan(spark, tmp_path):
    assert marked_after(spark, tmp_path, [day(8)]) == [by_hand(day(8))]
    assert (tmp_path / "out").is_dir() and not list(tmp_path.glob("out/checkpoints/*/state/*"))
