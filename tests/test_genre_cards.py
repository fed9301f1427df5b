"""The cards of chosen genres from stored figures, against those computed from the loans."""

import pytest

from circula.operators.dashboard import KPIS_BY_GENRE_SQL, genre_filtered_kpis, kpis_by_genre, kpis_of_genres
from circula.sources.tables import read_lending
from tests.conftest import assert_same, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_choice_of_genres(spark, tmp_path, scale):
    lib = read_lending(spark, data_dir(scale))
    assert_same(kpis_by_genre(lib), duck_for(data_dir(scale)), KPIS_BY_GENRE_SQL, ordered=False)
    kpis_by_genre(lib).write.parquet(str(tmp_path / "cards"))
    stored = spark.read.parquet(str(tmp_path / "cards"))
    names = sorted({r.genre_name for r in lib.genres.collect() if r.genre_name})
    for chosen in ([], names[:1], names[2:7], names, ["no such genre"]):
        assert kpis_of_genres(stored, lib.genres, chosen).collect() == genre_filtered_kpis(lib, chosen).collect()
