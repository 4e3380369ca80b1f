"""Build plans, holdings over time, clean lines, set documents and turning points against plain Python."""

from __future__ import annotations

import itertools
import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from brickyard.operators import build_plan, clean_lines, holdings_history, turning_points
from brickyard.plans import catalog_queries, reference_sql, stream_queries
from brickyard.plans.compare import duckdb_rows
from brickyard.sources.catalog import SCHEMAS

from .conftest import table_folder


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def requirements(root):
    """``{set_num: {(part_num, color_id): pieces}}`` of the primary inventories."""
    sql = reference_sql("buildable_sets")
    out = defaultdict(dict)
    for set_num, part, color, n in duckdb_rows(root, sql[: sql.index("), totals")] + ") SELECT set_num, part_num, color_id, required FROM req")[1]:
        out[set_num][part, color] = int(n)
    return out


def plain_plan(held, needs):
    """Every list walks all sets by size, then number, and builds what its unused pieces cover."""
    order = sorted(needs, key=lambda s: (-sum(needs[s].values()), s))
    for owner, stock in held.items():
        stock, step = Counter(stock), 0
        for s in order:
            if all(stock[k] >= n for k, n in needs[s].items()):
                stock -= Counter(needs[s])
                step += 1
                yield owner, step, s, sum(needs[s].values()), stock.total()


def test_build_plan_where_sets_compete_for_the_same_pieces(spark):
    rng = random.Random(4)
    needs = {f"{i}-1": {(p, 1): rng.randint(1, 4) for p in rng.sample("abcdef", rng.randint(1, 3))} for i in range(40)}
    held = {i: {(p, 1): rng.randint(4, 25) for p in "abcde"} for i in range(6)}
    rows = [
        (o, s, sum(n.values()), p, c, q) for o, stock in held.items() for s, n in needs.items()
        if all(stock.get(k, 0) >= v for k, v in n.items()) for (p, c), q in n.items()
    ]
    candidates = spark.createDataFrame(rows, "list_id long, set_num string, required_pieces long, part_num string, color_id int, required long")
    stock = spark.createDataFrame([(o, p, c, n) for o, h in held.items() for (p, c), n in h.items()], "list_id long, part_num string, color_id int, held long")
    built = {tuple(r) for r in build_plan.settle(candidates, stock).collect()}
    assert built == {(o, s) for o, _, s, *_ in plain_plan(held, needs)} and len(built) > 20


def test_build_plan_keeps_only_sets_within_reach(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(build_plan, "written", lambda df, job, write=build_plan.written: tables.setdefault(job, write(df, job)))
    sets = table(spark, "build_sets", [(s, None, None, None, None, None) for s in ("small", "large")])
    inventories = table(spark, "inventories", [(1, 1, "small"), (2, 1, "large")])
    lines = table(spark, "inventory_parts", [(1, "a", 1, 2, "f", None), (2, "a", 1, 1, "f", None), (2, "b", 1, 1, "f", None)])
    changes = table(spark, "part_list_changes", [(1, 5, "a", 1, 3, datetime(2024, 3, 1), datetime(2024, 3, 1))])
    got = build_plan.collection_build_plan(changes, sets, inventories, lines).collect()
    assert [tuple(r) for r in got] == [(5, 1, "small", 2, 1)]
    assert [r.set_num for r in tables["requirements"].collect()] == ["small"]


def test_open_stretches_are_the_merged_holdings(spark):
    root = table_folder("odd")
    open_now = stream_queries.list_holdings_history(spark, root).filter("valid_to is null").drop("valid_from", "valid_to")
    merged = stream_queries.collection_holdings_merge(spark, root).drop("changed_at", "change_id")
    assert open_now.exceptAll(merged).isEmpty() and merged.exceptAll(open_now).isEmpty()


def test_history_and_dates_by_hand(spark):
    def at(day, hour=0):
        return datetime(2024, 3, day, hour)

    # made-up changes of one key: held, repeated, corrected at the same instant, removed twice, held again; and invalid ones
    steps = [(1, 2, at(1)), (2, 2, at(2)), (3, 9, at(3)), (4, 5, at(3)), (5, 0, at(4)), (6, 0, at(5)), (7, 5, at(6)), (8, None, at(7))]
    rows = [(i, 1, "p", None, q, t, at(20)) for i, q, t in steps] + [(9, 1, " ", 1, 3, at(1), at(1))]
    changes = table(spark, "part_list_changes", [*reversed(rows), rows[0]])
    got = sorted((r.quantity, r.valid_from, r.valid_to) for r in holdings_history.list_holdings_history(changes).collect())
    assert got == [(2, at(1), at(3)), (5, at(3), at(4)), (5, at(6), None)]
    days = [date(2024, 3, 6), date(2024, 2, 1), date(2024, 3, 3), date(2024, 3, 5), date(2024, 3, 3), date(2030, 1, 1)]
    held = holdings_history.list_holdings_at_dates(changes, days).collect()
    assert sorted((r.as_of, r.quantity) for r in held) == [(days[2], 5), (days[0], 5), (days[5], 5)]
    assert holdings_history.list_holdings_at_dates(changes, []).collect() == []


def test_rejected_lines_keep_their_text_and_name_every_reason(spark, scratch_dir):
    good, spaced = (1, "p", None, 1, "TRUE", None), (1, "p ", None, 1, "true", None)
    bad = [(2, "q ", 1, 0, "f", "u"), (1, None, 1, None, None, None), (None, "p", 1, 1, "f", None)]
    lines = table(spark, "inventory_parts", [good, good, spaced, *bad, bad[0]])
    inventories, parts = table(spark, "inventories", [(1, 1, "a")]), table(spark, "parts", [("p", "n", 1, None), (" r", "n", 1, None)])
    out = f"{scratch_dir}/clean"
    for _ in range(2):  # a rerun replaces earlier output
        clean = clean_lines.clean_inventory_lines(lines, inventories, parts, out)
        assert [tuple(r) for r in clean.collect()] == [(1, "p", None, 1, True, None)] * 2
        rejected = {tuple(r)[:6]: r.reasons for r in spark.read.parquet(f"{out}/quarantine").collect()}
        assert rejected == {
            bad[0]: ["unknown_inventory", "unknown_part", "quantity_below_1"],
            bad[1]: ["unknown_part", "null_quantity"],
            bad[2]: ["unknown_inventory"],
        }


def plain_stretches(counts):
    n, best = len(counts), None
    for cuts in itertools.product([False, True], repeat=n - 1):
        lengths = [len(list(g)) for _, g in itertools.groupby(itertools.accumulate([0, *cuts]))]
        at, score = 0, -len(lengths) * math.log(n)
        for years in lengths:
            s = sum(counts[at : at + years])
            at, score = at + years, score + (s * math.log(s / years) if s else 0)
        if best is None or score > best[0] + 1e-9 * abs(score) or (
            abs(score - best[0]) <= 1e-9 * abs(score) and (len(lengths), lengths) < (len(best[1]), best[1])
        ):
            best = score, lengths
    return best[1]


def test_stretches_match_every_split():
    rng = random.Random(2)
    for _ in range(150):
        counts = [rng.choice([0, 0, 1, 2, 9, 30]) for _ in range(rng.randint(1, 9))]
        counts[0], counts[-1] = counts[0] or 1, counts[-1] or 1
        assert turning_points.steady_stretches(counts) == plain_stretches(counts), counts


def test_planted_turning_points_are_found(spark):
    levels = [(1980, 1985, 3), (1986, 1999, 40), (2003, 2010, 12)]  # and three years without any
    years = [y for first, last, n in levels for y in range(first, last + 1) for _ in range(n)]
    sets = table(spark, "build_sets", [(str(i), None, y, 2 + i % 2, None, None) for i, y in enumerate(years)] + [("x", "", None, 2, 1, "")])
    themes = table(spark, "themes", [(1, "Town ", None), (4, "TOWN", None), (2, "a", 1), (3, "b", 4)])
    got = turning_points.release_turning_points(sets, themes).orderBy("stretch").collect()
    assert [(r.ParentTheme, r.first_year, r.last_year, r.sets_per_year) for r in got] == [
        ("TOWN", 1980, 1985, 3), ("TOWN", 1986, 1999, 40), ("TOWN", 2000, 2002, 0), ("TOWN", 2003, 2010, 12),
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_turning_points_cover_the_chart(spark, folder):
    root = table_folder(folder)
    feed = catalog_queries.releases_by_parent_theme(spark, root).filter("ParentTheme is not null").collect()
    got = catalog_queries.release_turning_points(spark, root).collect()
    assert sum(r.sets for r in got) == sum(r.SetsReleased for r in feed)
    by_name = defaultdict(list)
    for r in feed:
        by_name[r.ParentTheme.lower().rstrip(" ")].append(r.year)
    assert {(min(y), max(y)) for y in by_name.values()} == {
        (min(r.first_year for r in g), max(r.last_year for r in g))
        for g in ([r for r in got if r.ParentTheme == name] for name in {r.ParentTheme for r in got})
    }
