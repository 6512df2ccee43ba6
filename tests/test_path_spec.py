"""Path definitions are read from the spec table and invalid ones are rejected."""

import pytest

from playlens.operators import game_path
from playlens.sources.tables import read_table
from conftest import data_dir


@pytest.fixture(scope="module")
def specs(spark):
    return read_table(spark, data_dir("sf0.01"), "funnel_specs")


def test_default_spec_matches_table(specs):
    assert game_path.load_path_spec(specs, "default") == game_path.PathSpec.default()


@pytest.mark.parametrize("name,steps", [("shop", ((11,), (12,), (31,), (32,), (33,))),
                                        ("quick", ((1,), (2, 3), (9,))),
                                        ("social", ((2010,), (40,), (41,)))])
def test_valid_specs(specs, name, steps):
    assert game_path.load_path_spec(specs, name).steps == steps


@pytest.mark.parametrize("name", ["broken_dup", "broken_cancel", "broken_gap", "missing"])
def test_invalid_specs_rejected(specs, name):
    with pytest.raises(game_path.PathSpecError):
        game_path.load_path_spec(specs, name)


@pytest.mark.parametrize("kwargs", [dict(steps=()), dict(steps=((1,), ())), dict(steps=((1,), (1,))),
                                    dict(steps=((1,), (2,)), cancels={3: (1, 1)}),
                                    dict(steps=((1,), (2,)), cancels={2: (0, 1)}),
                                    dict(steps=tuple((i,) for i in range(11))),
                                    dict(steps=((1,),), max_games=6)])
def test_constructor_validation(kwargs):
    with pytest.raises(game_path.PathSpecError):
        game_path.PathSpec(**kwargs)


def test_step_lookup_classifies_codes(spark):
    rows = spark.createDataFrame([(1, 1), (2, 3), (3, 6), (4, 7), (5, None)], "log_id bigint, logtype bigint")
    got = {r.event_id: (r.step, r.back_to, r.up_to) for r in
           game_path.step_lookup(rows, game_path.PathSpec.default()).collect()}
    assert got == {1: (0, None, None), 2: (1, None, None), 3: (None, 1, 4), 4: (None, None, None),
                   5: (None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_checks_agree_with_spec_validation(spark, folder):
    table = read_table(spark, data_dir(folder), "funnel_specs")
    checks = {r.funnel_id: r.valid for r in game_path.spec_checks(table).collect()}
    assert set(game_path.load_valid_specs(table)) == {k for k, ok in checks.items() if ok}
    assert {k for k, ok in checks.items() if not ok} == {"broken_dup", "broken_cancel", "broken_gap"}


def test_depths_by_spec_equal_single_folds(spark):
    from playlens.operators import timeline
    from playlens.sources.tables import read_game_log
    folder = data_dir("sf0.01")
    rows = timeline.day_slice(read_game_log(spark, folder), timeline.Window.for_date("20171118", "Asia/Shanghai"))
    specs = game_path.load_valid_specs(read_table(spark, folder, "funnel_specs"))
    for chunk in [None, 10_000]:
        together = {(r.funnel_id, r.player_uid): r.depth for r in game_path.depths_by_spec(rows, specs, chunk).collect()}
        for name, spec in specs.items():
            alone = {(name, r.player_uid): r.depth for r in game_path.path_depths(rows, spec).collect()}
            assert {k: v for k, v in together.items() if k[0] == name} == alone


def test_many_short_paths_are_all_loaded(spark):
    rows = [(f"path{i}", str(k), k, None) for i in range(400) for k in range(3)]
    rows += [("long", str(k), k, None) for k in range(1001)]
    specs = spark.createDataFrame(rows, "funnel_id string, logtype string, step int, cancel_to int")
    assert set(game_path.load_valid_specs(specs)) == {f"path{i}" for i in range(400)}


def test_paths_of_too_many_codes_are_rejected_with_a_reason(spark):
    rows = [(name, code, min(code, 1), None) for name, n in [("long", 1001), ("full", 1000)] for code in range(n)]
    specs = spark.createDataFrame(rows, "funnel_id string, logtype bigint, step int, cancel_to int")
    assert {r.funnel_id: r.reason for r in game_path.spec_checks(specs).collect()} == {"long": "more than 1000 codes", "full": None}
    assert set(game_path.load_valid_specs(specs)) == {"full"}
    with pytest.raises(game_path.PathSpecError):
        game_path.load_path_spec(specs, "long")
