"""Loads, merges, quarantines and profiles against plain-Python statements."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tablekeep.operators import stats
from tablekeep.plans import dumps, load
from tablekeep.spec import CITY, CONTINENTS, COUNTRY, COUNTRY_LANGUAGE, WORLD
from tests import dump_reference as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def tables(spark, folder):
    out = {"dump_lines": [(r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/dump_lines.parquet").collect()]}
    for name in WORLD:
        out[name] = [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    return out


def _typed_rows(raw, spec):
    """(file_name, line_no, values dict, errors, header columns) of clean parsed rows."""
    header = {(fn, ln): cols for fn, ln, table, cols, fields, error in ref.copy_load(raw) if table == spec.name}
    out = []
    for row in ref.conform(raw, spec):
        fn, ln, *values, errors = row
        out.append((fn, ln, dict(zip(spec.column_names, values)), errors, header[(fn, ln)]))
    return out


# ---- merge ---------------------------------------------------------------------


def test_merge_dump_into_city(spark, folder, tables, scratch):
    got = dumps.merge_dump_into_city(spark, folder, root=f"{scratch}/store").collect()
    winners = {}
    for fn, ln, values, errors, cols in _typed_rows(tables["dump_lines"], CITY):
        if errors or values["id"] is None:
            continue
        best = winners.get(values["id"])
        if best is None or (fn, ln) > best[0]:
            winners[values["id"]] = ((fn, ln), values, cols)
    city_by_id = defaultdict(list)
    for r in tables["city"]:
        city_by_id[r["id"]].append(r)
    want = Counter()
    for r in tables["city"]:
        if r["id"] not in winners:
            want[tuple(r[c] for c in CITY.column_names)] += 1
    got_rest = Counter()
    got_by_id = defaultdict(list)
    for r in got:
        if r.id in winners:
            got_by_id[r.id].append(r)
        else:
            got_rest[tuple(r[c] for c in CITY.column_names)] += 1
    assert got_rest == want
    for cid, (_, values, cols) in winners.items():
        rows = got_by_id[cid]
        assert len(rows) == 1, cid
        for c in CITY.column_names[1:]:
            if c in cols:
                assert rows[0][c] == values[c], (cid, c)
            else:
                allowed = {r[c] for r in city_by_id[cid]} or {None}
                assert rows[0][c] in allowed, (cid, c)


def test_merge_again_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    city = spark.read.parquet(f"{folder}/city.parquet")
    rows = dumps.conformed(dumps.parsed_lines(spark.read.parquet(f"{folder}/dump_lines.parquet")), CITY)
    once = dumps.merge_dump_rows(city, rows)
    twice = dumps.merge_dump_rows(once, rows)
    key = CITY.column_names
    # ids the dump wins are fixed after one merge; the rest are untouched
    assert Counter(tuple(r) for r in once.select(*key).collect()) == Counter(
        tuple(r) for r in twice.select(*key).collect()
    )


# ---- seed load -------------------------------------------------------------------


def _seed_counts(raw):
    counts = {}
    clean = {}
    parsed = ref.copy_load(raw)
    for spec in WORLD.values():
        counts[(spec.name, "parse")] = sum(1 for r in parsed if r[2] == spec.name and r[5] is not None)
        typed = _typed_rows(raw, spec)
        counts[(spec.name, "type")] = sum(1 for r in typed if r[3])
        clean[spec.name] = [r[2] for r in typed if not r[3]]
    for spec in WORLD.values():
        rows = clean[spec.name]
        counts[(spec.name, "not_null")] = sum(1 for r in rows for c in spec.not_null if r[c] is None)
        for chk in spec.checks:
            counts[(spec.name, chk.name)] = sum(
                1 for r in rows if r[chk.column] is not None and r[chk.column] not in chk.values
            )
        keys = Counter(tuple(r[k] for k in spec.primary_key) for r in rows)
        counts[(spec.name, "primary_key")] = sum(1 for k, n in keys.items() if n > 1 or None in k)
        for fk in spec.foreign_keys:
            parent = {r[fk.parent_columns[0]] for r in clean[fk.parent]}
            col = fk.columns[0]
            counts[(spec.name, fk.name)] = sum(1 for r in rows if r[col] is not None and r[col] not in parent)
    return counts


def test_seed_load(spark, folder, tables, scratch):
    report = load.seed_load(spark, folder, root=f"{scratch}/store").collect()
    want = _seed_counts(tables["dump_lines"])
    got = {(r.table_name, r.rule): r.violations for r in report}
    assert got == want
    published = {r.published for r in report}
    assert published == {all(v == 0 for v in want.values())}


# ---- quarantine -----------------------------------------------------------------------


def _quarantine(tables):
    raw = tables["dump_lines"]
    parsed = ref.copy_load(raw)
    rows = {}
    typed_by_line = {}
    for spec in WORLD.values():
        for fn, ln, values, errors, _ in _typed_rows(raw, spec):
            typed_by_line[(fn, ln)] = (values, errors)
    for fn, ln, table, cols, fields, error in parsed:
        if table not in WORLD:
            continue
        spec = WORLD[table]
        reasons = []
        values = {}
        if error is not None:
            reasons.append("parse")
        else:
            values, errors = typed_by_line[(fn, ln)]
            if errors:
                reasons.append("type")
            if any(values[c] is None for c in spec.not_null):
                reasons.append("not_null")
            for chk in spec.checks:
                if values[chk.column] is not None and values[chk.column] not in chk.values:
                    reasons.append(chk.name)
        rows[(fn, ln)] = [table, values, reasons]
    for spec in WORLD.values():
        keys = Counter(
            tuple(v[k] for k in spec.primary_key) for t, v, rs in rows.values() if t == spec.name and not rs
        )
        for t, v, rs in rows.values():
            if t == spec.name and not rs and keys[tuple(v[k] for k in spec.primary_key)] > 1:
                rs.append("primary_key")
    typed_parents = {"city": {r["id"] for r in tables["city"]}, "country": {r["code"] for r in tables["country"]}}
    while True:
        kept = {
            "city": {v["id"] for t, v, rs in rows.values() if t == "city" and not rs},
            "country": {v["code"] for t, v, rs in rows.values() if t == "country" and not rs},
        }
        changed = []
        for line, (t, v, rs) in rows.items():
            if rs:
                continue
            for fk in WORLD[t].foreign_keys:
                key = v[fk.columns[0]]
                if key is not None and key not in typed_parents[fk.parent] and key not in kept[fk.parent]:
                    changed.append(line)
        if not changed:
            break
        for line in changed:
            rows[line][2].append("foreign_key")
    return Counter((fn, ln, t, tuple(rs)) for (fn, ln), (t, v, rs) in rows.items() if rs)


def test_load_dump_quarantine(spark, folder, tables, scratch):
    got = Counter(
        (r.file_name, r.line_no, r.table_name, tuple(r.reasons))
        for r in load.load_dump_quarantine(spark, folder, root=f"{scratch}/store").collect()
    )
    assert got == _quarantine(tables)


def test_orphans_are_found_by_distinct_keys(spark, monkeypatch):
    schema = "file_name string, line_no long, table_name string, key string, ref_table string, ref string"
    # Cities of a country that exists, of a missing one, and of one whose capital is itself an orphan.
    rows = [("f", n, "city", str(n), "country", ["AAA", "BBB", "CCC"][n % 3]) for n in range(30)]
    rows += [("f", 30, "country", "CCC", "city", "1"), ("f", 31, "country", "DDD", None, None)]
    parents = spark.createDataFrame([("country", "AAA"), ("country", "AAA")], "ref_table string, ref string")
    sizes, materialize = {}, load.materialize

    def counted(df, job, name):
        stored = materialize(df, job, name)
        sizes.setdefault(name, stored.count())
        return stored

    monkeypatch.setattr(load, "materialize", counted)
    found = Counter(r.line_no for r in load._orphans(spark.createDataFrame(rows, schema), parents).collect())
    assert found == Counter([*(n for n in range(30) if n % 3), 30])
    # Only distinct keys meet the parents: three countries and one city.
    assert (sizes["refs"], sizes["outside"]) == (4, 3)


# ---- profiles -----------------------------------------------------------------------------


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def test_analyze_tables(spark, folder, tables):
    got = {(r.table_name, r.column_name): r for r in load.analyze_tables(spark, folder).collect()}
    assert len(got) == 24
    for spec in (CITY, COUNTRY, COUNTRY_LANGUAGE):
        rows = tables[spec.name]
        for col in spec.columns:
            r = got[(spec.name, col.name)]
            values = [row[col.name] for row in rows if row[col.name] is not None]
            assert r.rows == len(rows) and r.nulls == len(rows) - len(values)
            floating = col.kind == "real"
            if floating:
                assert r.distinct_values == len({0.0 if v == 0 else v for v in values if not math.isnan(v)} ) + (
                    1 if any(math.isnan(v) for v in values) else 0
                )
                assert r.top_values is None and r.top_counts is None
            else:
                assert r.distinct_values == len(set(values))
                counts = Counter(_text(v) if col.kind != "numeric" else f"{v:.2f}" for v in values)
                top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
                assert list(r.top_values) == [k for k, _ in top], (spec.name, col.name)
                assert list(r.top_counts) == [n for _, n in top]
            if col.kind == "text" or col.kind == "char":
                if values:
                    assert r.min_text == min(values, key=lambda s: s.encode("utf-8"))
                    assert r.max_text == max(values, key=lambda s: s.encode("utf-8"))
                    assert r.avg_bytes == pytest.approx(sum(len(v.encode()) for v in values) / len(values))
            elif col.kind != "boolean":
                nums = [float(v) for v in values if not (isinstance(v, float) and math.isnan(v))]
                if nums:
                    assert r.min_num == pytest.approx(min(nums)) and r.max_num == pytest.approx(max(nums))


def _check_profile(found, rows):
    """Exact counts, distinct values within 5% and quartiles within 1% in rank."""
    assert [r.column_name for r in found] == CITY.column_names
    for r in found:
        values = [row[r.column_name] for row in rows if row[r.column_name] is not None]
        assert r.rows == len(rows) and r.nulls == len(rows) - len(values)
        exact = len(set(values))
        assert abs(r.approx_distinct - exact) <= (2 if exact < 40 else 0.05 * exact)
        if r.column_name in ("id", "population") and values:
            ordered = sorted(values)
            q1, q2, q3 = r.quartiles
            assert q1 <= q2 <= q3
            for q, frac in zip(r.quartiles, (0.25, 0.5, 0.75)):
                lo = sum(1 for v in ordered if v < q)
                hi = sum(1 for v in ordered if v <= q)
                target = frac * len(ordered)
                assert lo - 0.01 * len(ordered) <= target <= hi + 0.01 * len(ordered)
        else:
            assert r.quartiles is None


def test_table_stats_approx(spark, folder, tables):
    _check_profile(load.table_stats_approx(spark, folder).collect(), tables["city"])


def test_profile_after_append(spark, folder, tables, scratch):
    changes = spark.read.parquet(f"{folder}/city_changes.parquet").where("lower(trim(op)) = 'save' AND id IS NOT NULL")
    saved = [r.asDict() for r in changes.select(*CITY.column_names).collect()]
    _check_profile(load.profile_after_append(spark, folder, f"{scratch}/profile").collect(), tables["city"] + saved)
    # The next append adds to the stored profile.
    _check_profile(load.profile_after_append(spark, folder, f"{scratch}/profile").collect(), tables["city"] + 2 * saved)


def test_summaries_of_no_rows(spark):
    empty = stats.column_sketches(spark.createDataFrame([(None, None)], "a int, b string"))
    found = stats.sketch_stats(stats.merge_sketches(empty.union(empty))).collect()
    assert [tuple(r) for r in found] == [("a", 2, 2, 0, None), ("b", 2, 2, 0, None)]


def test_column_histogram(spark, folder, tables):
    values = sorted(r["population"] for r in tables["city"] if r["population"] is not None)
    bounds = sorted((r.bucket, r.bound) for r in load.column_histogram(spark, folder).collect())
    assert [b for b, _ in bounds] == list(range(101))
    assert bounds[0][1] == values[0] and bounds[-1][1] == values[-1]
    n = len(values)
    for i, bound in bounds:
        assert i == 0 or bound >= bounds[i - 1][1]
        lo = sum(1 for v in values if v < bound)
        hi = sum(1 for v in values if v <= bound)
        assert lo - 0.01 * n <= i * n / 100 <= hi + 0.01 * n


def test_continents_are_the_declared_seven():
    assert sorted(CONTINENTS) == sorted(COUNTRY.checks[0].values)


def test_dump_load_summary(spark, folder, tables):
    quarantined = Counter()
    for fn, ln, table, reasons in _quarantine(tables).elements():
        quarantined[(fn, table)] += 1
    lines, parse = Counter(), Counter()
    for fn, ln, table, cols, fields, error in ref.copy_load(tables["dump_lines"]):
        if table in WORLD:
            lines[(fn, table)] += 1
            parse[(fn, table)] += error is not None
    got = {(r.file_name, r.table_name): r for r in load.dump_load_summary(spark, folder).collect()}
    assert set(got) == set(lines)
    for key, r in got.items():
        assert (r.data_lines, r.parse_errors, r.quarantined) == (lines[key], parse[key], quarantined[key])
        assert r.kept == r.data_lines - r.quarantined
