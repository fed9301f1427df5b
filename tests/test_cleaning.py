"""Loans entered again, names entered twice, and exports of changes, on made-up rows."""

import datetime as dt
import random

import pytest

from circula.operators.catalogue import CATALOGUE_MERGES_SQL, catalogue_merges
from circula.operators.rekeyed import REKEYED_LOANS_SQL, rekeyed_loans
from circula.schema import SCHEMAS
from circula.sources.tables import read_lending
from tests.conftest import assert_same, data_dir, duck_for

DAY = dt.date(2026, 3, 2)


def repeats_by_hand(loans: dict) -> dict:
    """Every distance tried on every loan, run by run."""
    originals = {}
    for k in range(1, max(loans, default=0)):
        run = []
        for i in range(1, max(loans) + 2):
            if i in loans and None not in loans[i] and loans.get(i - k) == loans[i]:
                run.append(i)
                continue
            if len(run) >= 10 and len({loans[j][1] for j in run}) > 1:
                for j in run:
                    originals[j] = min(originals.get(j, j), j - k)
            run = []

    def end(i):
        return end(originals[i]) if i in originals else i

    return {i: end(i) for i in originals}


def found(spark, loans: dict) -> dict:
    rows = [(i, book, reader, day, None, None, None) for i, (book, reader, day) in loans.items()]
    random.Random(1).shuffle(rows)
    return {r.loan_id: r.original_id for r in rekeyed_loans(spark.createDataFrame(rows + rows[:5], SCHEMAS["loans"])).collect()}


def numbered(keys: list, start: int = 1) -> dict:
    return dict(enumerate(keys, start))


def test_repeated_runs(spark):
    plain = [(n, 100 + n, DAY) for n in range(40)]
    card = [(n % 3, 7, DAY) for n in range(30)]  # one reader borrows many copies in a day
    # Ten and nine repeated loans, a block entered three times, a card's loans alone, then with a neighbour on either side.
    cases = [plain + plain[5:15], plain + plain[5:14], plain[:12] + plain[:12] + plain[20:22] + plain[:12], card,
             card + plain[:1] + plain[3:5] + card + plain[:1], plain[:1] + card[:25] + plain[3:5] + plain[:1] + card,
             plain[:10] + [(None, 1, DAY)] * 12 + plain[:10], [(1, 7, DAY)] * 30 + plain[:3] + [(1, 7, DAY)] * 14 + plain[:3]]
    for keys in cases:
        loans = numbered(keys)
        assert found(spark, loans) == repeats_by_hand(loans)
    assert len(repeats_by_hand(numbered(cases[0]))) == 10 and not repeats_by_hand(numbered(cases[1])) and not repeats_by_hand(numbered(card))


def test_repeats_in_random_loans_and_across_blocks(spark):
    rng = random.Random(5)
    for _ in range(3):
        keys = []
        while len(keys) < 300:
            at, size = rng.randrange(len(keys) + 1), rng.randrange(1, 30)
            keys += keys[at:at + size] if rng.random() < 0.5 else [(rng.randrange(2), rng.choice([1, 1, 1, 2]), DAY) for _ in range(size)]
        loans = numbered(keys)
        assert found(spark, loans) == repeats_by_hand(loans)
    plain = [(n, 100 + n, DAY) for n in range(20)]
    first = (1 << 16) - 6
    assert found(spark, numbered(plain + plain, first)) == {first + 20 + n: first + n for n in range(20)}
    assert found(spark, {}) == {}


def read_table_removed(spark, folder) -> set:
    return {r.loan_id for r in spark.read.parquet(f"{folder}/removed_loans.parquet").collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables_equal_sql(spark, scale):
    lib, con = read_lending(spark, data_dir(scale)), duck_for(data_dir(scale))
    assert_same(rekeyed_loans(lib.loans), con, REKEYED_LOANS_SQL, ordered=False)
    assert_same(catalogue_merges(lib), con, CATALOGUE_MERGES_SQL, ordered=False)
