"""Jobs without an SQL restatement, compared with plain-Python computations."""

import datetime as dt
import html
import json
from collections import Counter, defaultdict

import pytest

from pantry.plans import cleaning, profile, quality, reports, versions
from pantry.schema import RAW_FIELDS
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _feed_rows(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/recipe_feed.parquet").collect()


def _cleaned_py(rows):
    out = []
    for r in rows:
        cook, prep = brute.minutes(r.cookTime), brute.minutes(r.prepTime)
        out.append(
            dict(
                record_id=r.record_id, arrived_at=r.arrived_at, url=r.url if r.url != "" else None,
                ingredients=brute.clean(r.ingredients), name=brute.clean(r.name),
                date=brute.published(r.datePublished), cook=cook, prep=prep, total=cook + prep,
            )
        )
    return out


def _report(rows, term="beef"):
    groups = defaultdict(list)
    for r in rows:
        if r["ingredients"] is not None and term.lower() in r["ingredients"] and r["total"] != 0:
            groups[brute.label(r["total"])].append(r["total"])
    return {k: (brute.half_up(sum(v) / len(v), 2), len(v)) for k, v in groups.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_entities_decode_like_html5(spark, folder):
    pages = spark.read.parquet(f"{data_dir(folder)}/pages.parquet").collect()
    got = {r.page_id: r.html for r in cleaning.decode_page_entities(spark, data_dir(folder)).collect()}
    assert got == {p.page_id: (None if p.html is None else html.unescape(p.html)) for p in pages}


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_and_filters(spark, folder):
    where = data_dir(folder)
    rows = _cleaned_py(_feed_rows(spark, folder))
    want = _report(rows)
    got = [tuple(r) for r in reports.difficulty_report(spark, where).collect()]
    assert {d: a for d, a in got} == {k: v[0] for k, v in want.items()}
    assert [a for _, a in got] == sorted((a for _, a in got), reverse=True)

    kept = sorted(
        (r["record_id"], r["ingredients"], r["total"]) for r in rows
        if r["ingredients"] is not None and "beef" in r["ingredients"] and r["total"] != 0
    )
    assert sorted(tuple(r) for r in cleaning.ingredient_filter(spark, where).collect()) == kept

    by_month = defaultdict(list)
    for r in rows:
        if r["ingredients"] is not None and "beef" in r["ingredients"] and r["total"] != 0:
            by_month[(r["arrived_at"].date().replace(day=1), brute.label(r["total"]))].append(r["total"])
    got_month = {(r.arrival_month, r.difficulty): (r.avg_total_cooking_time, r.recipes)
                 for r in reports.difficulty_report_by_month(spark, where).collect()}
    assert got_month == {k: (brute.half_up(sum(v) / len(v), 2), len(v)) for k, v in by_month.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_statistics(spark, folder):
    where = data_dir(folder)
    rows = _cleaned_py(_feed_rows(spark, folder))
    n = len(rows)
    years = Counter(r["date"].year for r in rows if r["date"] is not None)
    peak = min(years, key=lambda y: (-years[y], y))
    want = (
        n,
        round(100.0 * sum(r["total"] == 0 for r in rows) / n, 2),
        round(100.0 * sum(r["ingredients"] is not None and "beef" in r["ingredients"] for r in rows) / n, 2),
        peak,
        years[peak],
        round(sum(r["prep"] for r in rows) / n, 1),
        round(sum(r["cook"] for r in rows) / n, 1),
    )
    got = tuple(profile.dataset_profile(spark, where).first())
    assert got[0] == want[0] and got[3:5] == want[3:5]
    for g, w in zip(got[1:3] + got[5:], want[1:3] + want[5:]):
        assert g == pytest.approx(w, abs=1e-9)
    share = profile.ingredient_share(spark, where).first()
    assert share.term_rows == sum(r["ingredients"] is not None and "beef" in r["ingredients"] for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_results_within_their_bounds(spark, folder):
    where = data_dir(folder)
    rows = _cleaned_py(_feed_rows(spark, folder))
    exact = defaultdict(set)
    for r in rows:
        if r["date"] is not None and r["url"] is not None:
            exact[r["date"].year].add(r["url"])
    got = {r.year: r.distinct_recipes for r in profile.approx_distinct_recipes(spark, where).collect()}
    assert set(got) == set(exact)
    for y, urls in exact.items():
        if len(urls) < 100:
            assert got[y] == len(urls)
        else:
            assert abs(got[y] - len(urls)) <= 0.05 * len(urls)

    totals = defaultdict(list)
    for r in rows:
        if r["total"] != 0:
            totals[brute.label(r["total"])].append(r["total"])
    for r in reports.approx_time_quantiles(spark, where).collect():
        values = sorted(totals[r.difficulty])
        n = len(values)
        assert r.recipes == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be a value from the data"
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def _json_kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return None


def blank(line):
    return line.strip(" \t\n\r\x0b\x0c") == ""


def _parse(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_line_checks(spark, folder):
    where = data_dir(folder)
    lines = spark.read.parquet(f"{where}/feed_lines.parquet").collect()
    failures = {r.line_id for r in lines if not blank(r.line) and _parse(r.line) is None}
    assert {r.line_id for r in quality.json_parse_failures(spark, where).collect()} == failures

    keys = defaultdict(lambda: [0, None])
    kinds = {}
    for r in lines:
        obj = None if blank(r.line) else _parse(r.line)
        if obj is None:
            continue
        for k in obj:
            if k not in RAW_FIELDS:
                entry = keys[k]
                entry[0] += 1
                entry[1] = r.arrived_at if entry[1] is None else min(entry[1], r.arrived_at)
        for k in RAW_FIELDS:
            kind = _json_kind(obj.get(k))
            if kind:
                kinds[(r.line_id, k)] = (kind, str(obj[k]) if kind == "number" and isinstance(obj[k], int) else None)
    got_keys = {r.json_key: (r.lines, r.first_arrived_at) for r in quality.unknown_json_keys(spark, where).collect()}
    assert got_keys == {k: tuple(v) for k, v in keys.items()}
    got_kinds = {(r.line_id, r.json_key): r for r in quality.json_type_mismatches(spark, where).collect()}
    assert set(got_kinds) == set(kinds)
    for key, (kind, text) in kinds.items():
        assert got_kinds[key].json_type == kind
        if text is not None:
            assert got_kinds[key].value_text == text

    per_file = defaultdict(lambda: [0, 0])
    for r in lines:
        if blank(r.line):
            per_file[r.source_file]
            continue
        obj = _parse(r.line) or {}
        values = [obj.get(k) for k in RAW_FIELDS]
        empty = all(v is None or v == "" for v in values)
        per_file[r.source_file][0] += 1
        per_file[r.source_file][1] += int(empty)
    got_rate = {r.source_file: (r.lines, r.quarantined) for r in quality.quarantine_rate_by_file(spark, where).collect()}
    assert got_rate == {k: tuple(v) for k, v in per_file.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_same_name_and_current_report(spark, folder):
    where = data_dir(folder)
    rows = _cleaned_py(_feed_rows(spark, folder))
    names = defaultdict(lambda: [set(), 0])
    for r in rows:
        if r["name"] is not None and r["url"] is not None and r["url"].strip(" ") != "":
            names[r["name"]][0].add(r["url"])
            names[r["name"]][1] += 1
    want = {k: (len(v[0]), v[1]) for k, v in names.items() if len(v[0]) >= 2}
    got = {r.name: (r.urls, r.rows) for r in versions.same_name_recipes(spark, where).collect()}
    assert got == want

    latest = {}
    for r in rows:
        if r["url"] is None or r["url"].strip(" ") == "":
            continue
        cur = latest.get(r["url"])
        if cur is None or (r["arrived_at"], r["record_id"]) > (cur["arrived_at"], cur["record_id"]):
            latest[r["url"]] = r
    want_report = _report(latest.values())
    got_report = {r.difficulty: (r.avg_total_cooking_time, r.recipes) for r in versions.report_current_recipes(spark, where).collect()}
    assert got_report == want_report


def test_validated_table_reload_filters_run_dates(spark):
    where = data_dir("sf0.001")
    n = spark.read.parquet(f"{where}/recipe_feed.parquet").count()
    both = reports.validated_table_reload(spark, where)
    assert both.count() == n
    early = reports.validated_table_reload(spark, where, ["2020-07-01"]).collect()
    assert {r.executionDate for r in early} == {dt.date(2020, 7, 1)}
    assert reports.validated_table_reload(spark, where, []).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_reasons(spark, folder):
    where = data_dir(folder)
    want = Counter()
    for r in spark.read.parquet(f"{where}/feed_lines.parquet").collect():
        if blank(r.line):
            continue
        obj = _parse(r.line)
        if obj is None:
            want[(r.source_file, "not_json_object")] += 1
        elif all(obj.get(k) is None or obj.get(k) == "" for k in RAW_FIELDS):
            present = any(k in obj for k in RAW_FIELDS)
            want[(r.source_file, "empty_recipe_fields" if present else "no_recipe_fields")] += 1
    got = {(r.source_file, r.reason): r.lines for r in quality.quarantine_reasons(spark, where).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_term_share_by_year(spark, folder):
    where = data_dir(folder)
    rows = [r for r in _cleaned_py(_feed_rows(spark, folder)) if r["date"] is not None]
    per_year = Counter(r["date"].year for r in rows)
    terms = spark.read.parquet(f"{where}/search_terms.parquet").collect()
    want = {}
    for t in terms:
        if t.term is None:
            continue
        hits = Counter(r["date"].year for r in rows if r["ingredients"] is not None and t.term.lower() in r["ingredients"])
        for y, n in hits.items():
            want[(t.term_id, y)] = (n, per_year[y], round(100.0 * n / per_year[y], 2))
    got = {(r.term_id, r.year): (r.matches, r.year_rows, r.match_pct) for r in reports.term_share_by_year(spark, where).collect()}
    assert set(got) == set(want)
    for k, (n, total, pct) in want.items():
        assert got[k][:2] == (n, total)
        assert got[k][2] == pytest.approx(pct)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_by_year(spark, folder):
    rows = _cleaned_py(_feed_rows(spark, folder))
    groups = defaultdict(list)
    for r in rows:
        if r["date"] is not None and r["ingredients"] is not None and "beef" in r["ingredients"] and r["total"] != 0:
            groups[(r["date"].year, brute.label(r["total"]))].append(r["total"])
    want = {k: (brute.half_up(sum(v) / len(v), 2), len(v)) for k, v in groups.items()}
    got = {(r.year, r.difficulty): (r.avg_total_cooking_time, r.recipes)
           for r in reports.difficulty_report_by_year(spark, data_dir(folder)).collect()}
    assert got == want
