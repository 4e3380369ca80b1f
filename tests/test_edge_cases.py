"""Hand-checkable catalogs: NULLs, repeated names, orphans, cycles and missing parents.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from brickyard.operators import inventory, parts, quality, releases
from brickyard.sources.catalog import SCHEMAS


@pytest.fixture(scope="module")
def tiny(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    themes = df("themes", [
        (1, "Space", None), (2, "Moon Base", 1), (3, "Rovers", 2), (4, "Harbor", None),
        (5, "Rovers", 4), (6, "Solo", None), (7, "space ", None), (8, "Lost", 99),
        (9, "Loop A", 10), (10, "Loop B", 9), (11, None, 1),
    ])
    sets = df("build_sets", [
        ("10-1", "Launch Pad", 1999, 1, 5, None), ("11-1", "Crater Camp", 1999, 2, 7, None),
        ("12-1", "Buggy", 2000, 3, 1, None), ("13-1", "Buggy", 2000, 5, 4, None),
        ("14-1", None, 2001, 2, None, None), ("15-1", "Beacon", None, 6, 0, None),
        ("16-1", "Stray", 2001, 42, 4, None), ("17-1", "Probe", 2000, 7, 2, None),
        ("18-1", "Spin", 2002, 9, 3, None), ("19-1", "Nameless", 2002, 11, 1, None),
        ("20-1", "Drift", 2002, None, 1, None),
    ])
    inventories = df("inventories", [
        (1, 1, "10-1"), (2, 1, "11-1"), (3, 2, "11-1"), (4, 1, "12-1"), (5, 1, "13-1"), (6, 1, "15-1"), (10, 1, "99-1"),
    ])
    lines = df("inventory_parts", [
        (1, "300", 1, 3, "f", None), (1, "300b", 2, 2, "f", None), (2, "300", 1, 4, "f", None),
        (2, "0300", 1, 3, "f", None), (3, "300", 1, 7, "f", None), (4, "300b", None, 1, "t", None),
        (5, "12d", 3, 1, "f", None), (5, "12d", 3, 1, "f", None), (10, "777", 2, 6, "f", None),
    ])
    catalog_parts = df("parts", [
        ("300", "Block", 1, "Plastic"), ("300b", "Block", 1, "Plastic"), ("0300", "Plate", 2, None),
        ("12d", "Hinge", None, "Plastic"), ("abcdefghijklmnopqrstuvwxy", "Long Key", 1, "Plastic"), ("", "Empty Key", 1, None),
    ])
    return dict(themes=themes, sets=sets, inventories=inventories, lines=lines, parts=catalog_parts)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_releases_by_year_has_null_group_counting_zero(tiny):
    got = [tuple(r) for r in releases.releases_by_year(tiny["sets"]).collect()]
    assert got == [(None, 0), (1999, 2), (2000, 3), (2001, 2), (2002, 3)]


def test_sets_per_theme_merges_names_ignoring_case_and_trailing_space(tiny):
    got = {r.name: r.NumberOfSets for r in releases.sets_per_theme(tiny["sets"], tiny["themes"]).collect()}
    # Space(1) and 'space '(7) merge under the smaller spelling; the unnamed set 14-1 adds 0
    assert got["Space"] == 2
    assert got["Rovers"] == 2
    assert got["Moon Base"] == 1
    assert got[None] == 1


def test_average_parts_skips_nulls(tiny):
    got = {r.Theme: r.AverageParts for r in releases.average_parts_per_theme(tiny["sets"], tiny["themes"]).collect()}
    assert got["Moon Base"] == 7.0
    assert got["Space"] == 3.5
    assert got["Rovers"] == 2.5
    assert got["Solo"] == 0.0


def test_sets_under_parent_takes_direct_children_only(tiny):
    got = rows(releases.sets_under_parent(tiny["sets"], tiny["themes"], "space"), "SetName", "SubTheme")
    # theme 2 and the unnamed theme 11 are Space's children; Rovers (3) is a grandchild
    assert got == sorted([("Crater Camp", "Moon Base"), (None, "Moon Base"), ("Nameless", None)], key=repr)


def test_pieces_in_set_adds_inventories_and_same_named_sets(tiny):
    def total(name):
        return inventory.pieces_in_set(tiny["sets"], tiny["inventories"], tiny["lines"], name).first()[0]

    assert total("Crater Camp") == 14
    assert total("buggy") == 3
    assert total("no such set") is None


def test_reconcile_statuses(tiny):
    got = rows(
        inventory.reconcile_piece_counts(tiny["sets"], tiny["inventories"], tiny["lines"]), "set_num", "inventory_id", "status"
    )
    status = {(s, i): st for s, i, st in got}
    assert status[("10-1", 1)] == "match"
    assert status[("11-1", 2)] == "match"
    assert status[("11-1", 3)] == "match"
    assert status[("13-1", 5)] == "mismatch"
    assert status[("12-1", 4)] == "match"
    assert status[("15-1", 6)] == "no_lines"
    assert status[("14-1", None)] == "no_inventory"


def test_part_frequency_keeps_leading_zero_keys_apart(tiny):
    got = {r.Part: r.Frequency for r in parts.part_frequency(tiny["lines"]).collect()}
    assert got == {"300": 14, "777": 6, "0300": 3, "300b": 3, "12d": 2}


def test_null_key_probe_is_zero_and_audit_counts_keys(tiny):
    assert quality.null_key_probe(tiny["parts"]).first()[0] == 0
    a = quality.audit_key_column(tiny["parts"]).first().asDict()
    assert a == {"total_rows": 6, "null_keys": 0, "non_integer_keys": 4, "altered_keys": 1, "too_long_keys": 1}


def test_rewrite_part_keys_is_idempotent(tiny):
    once = quality.rewrite_part_keys(tiny["parts"])
    twice = quality.rewrite_part_keys(once)
    assert rows(once, "part_num", "name") == rows(twice, "part_num", "name")
    assert max(len(r.part_num) for r in once.collect()) == 20


def test_set_variants_groups_on_text_before_last_dash(spark):
    s = spark.createDataFrame(
        [("K10-1", "a", 2000, 1, 1, None), ("K10-2", "b", 2003, 1, 1, None), ("9", "c", None, 1, 1, None),
         ("9", "d", None, 1, 1, None), ("1-2-3", "e", 1999, 1, 1, None)],
        SCHEMAS["build_sets"],
    )
    got = {r.base: (r.variants, list(r.set_nums), r.first_year, r.last_year) for r in releases.set_variants(s).collect()}
    assert got == {"K10": (2, ["K10-1", "K10-2"], 2000, 2003), "9": (2, ["9", "9"], None, None)}


def test_duplicate_name_groups_fold_case_space_and_unicode_forms(spark):
    s = spark.createDataFrame(
        [("1", "Café  Bar", 1, 1, 1, None), ("2", "café bar ", 1, 1, 1, None), ("3", "CAFÉ BAR", 1, 1, 1, None),
         ("4", "Solo", 1, 1, 1, None), ("5", "Solo", 1, 1, 1, None)],
        SCHEMAS["build_sets"],
    )
    got = {r.norm_name: (r.spellings, r.sets) for r in releases.duplicate_name_groups(s).collect()}
    assert got == {"café bar": (3, 3)}


def test_nested_explosion_multiplies_bundles_and_fails_on_cycles(spark):
    # made-up bundles: set A packs two of B, B packs three of C
    sets = spark.createDataFrame(
        [("A-1", "a", 2000, 1, 1, None), ("B-1", "b", 2000, 1, 1, None), ("C-1", "c", 2000, 1, 1, None)],
        SCHEMAS["build_sets"],
    )
    inventories = spark.createDataFrame([(1, 1, "A-1"), (2, 1, "B-1"), (3, 1, "C-1"), (4, 2, "C-1")], SCHEMAS["inventories"])
    lines = spark.createDataFrame(
        [(1, "p", 1, 1, "f", None), (2, "q", 1, 2, "f", None), (3, "p", 1, 5, "t", None), (4, "z", 1, 9, "f", None)],
        SCHEMAS["inventory_parts"],
    )
    bundles = spark.createDataFrame([(1, "B-1", 2), (2, "C-1", 3), (2, "X-9", 4)], SCHEMAS["inventory_sets"])
    got = {(r.set_num, r.part_num): r.quantity for r in inventory.nested_set_explosion(sets, inventories, lines, bundles).collect()}
    # C's primary inventory is version 1 (id 3); X-9 is not a set and adds nothing
    assert got == {("A-1", "p"): 1 + 2 * 3 * 5, ("A-1", "q"): 2 * 2, ("B-1", "q"): 2, ("B-1", "p"): 3 * 5, ("C-1", "p"): 5}
    looped = bundles.union(spark.createDataFrame([(3, "A-1", 1)], SCHEMAS["inventory_sets"]))
    with pytest.raises(Exception):
        inventory.nested_set_explosion(sets, inventories, lines, looped).collect()


def test_bundles_nested_seventy_deep(spark):
    # made-up bundles: each set holds one piece of its own and the next set once, the last but one twice
    n = 71
    sets = spark.createDataFrame([(f"{i}", "s", 2000, 1, 1, None) for i in range(n)], SCHEMAS["build_sets"])
    inventories = spark.createDataFrame([(i, 1, f"{i}") for i in range(n)], SCHEMAS["inventories"])
    lines = spark.createDataFrame([(i, "p", 1, 1, "f", None) for i in range(n)], SCHEMAS["inventory_parts"])
    bundles = spark.createDataFrame([(i, f"{i + 1}", 1 + (i == n - 2)) for i in range(n - 1)], SCHEMAS["inventory_sets"])
    got = {int(r.set_num): r.quantity for r in inventory.nested_set_explosion(sets, inventories, lines, bundles).collect()}
    assert got == {i: n - i + (i < n - 1) for i in range(n)}
