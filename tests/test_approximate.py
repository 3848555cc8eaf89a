"""Approximate queries against brute-force exact answers."""

import math

from canvass.plans.approximate import (
    approx_answer_quantiles,
    approx_cell_responses,
    approx_survey_participation,
)
from canvass.plans.reports import CELL_TOTALS_SQL
from canvass.plans.tags import tag_cooccurrence_groups
from canvass.sources.tables import read_parquet_tables
from tests.oracle import data_dir, duckdb_rows


def test_cell_sizes_within_five_percent_for_most_cells(spark):
    path = data_dir("odd")
    got = {tuple(r[:4]): (r.approx_responses, r.submitted)
           for r in approx_cell_responses(read_parquet_tables(spark, path)).collect()}
    _, exact = duckdb_rows(CELL_TOTALS_SQL, path)
    exact = {tuple(r[:4]): (r[5], r[6]) for r in exact}
    assert set(got) == set(exact)
    close = sum(1 for k, (n, _) in exact.items() if abs(got[k][0] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(got[k][1] == s for k, (_, s) in exact.items())


def test_quantiles_are_within_rank_tolerance(spark):
    path = data_dir("odd")
    sql = """
    SELECT r.organization_id, r.survey_id, r.question_response_integer AS a
    FROM responses r JOIN surveys s ON s.id = r.survey_id AND s.organization_id = r.organization_id
    JOIN survey_templates t ON t.id = s.survey_template_id JOIN questions q ON q.id = t.question_id
    WHERE q.type = 'Question::ScaleQuestion' AND r.submitted_at IS NOT NULL
      AND r.question_response_integer BETWEEN 1 AND 10
    """
    answers = {}
    for org, survey, a in duckdb_rows(sql, path)[1]:
        answers.setdefault((org, survey), []).append(a)
    got = approx_answer_quantiles(read_parquet_tables(spark, path)).collect()
    assert {(r.organization_id, r.survey_id) for r in got} == set(answers)
    for r in got:
        values = sorted(answers[(r.organization_id, r.survey_id)])
        n = len(values)
        assert r.answers == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, v)
            assert min(abs(k - target) for k in ranks) <= slack + 1, (r, q, v)


def test_sample_is_deterministic_and_exact_at_full_fraction(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    a = sorted(approx_survey_participation(tables, 0.2).collect(), key=repr)
    b = sorted(approx_survey_participation(tables, 0.2).collect(), key=repr)
    assert a == b
    total = tables.responses.where("survey_id IS NOT NULL").count()
    kept = sum(r.sampled for r in a)
    assert abs(kept - 0.2 * total) < 4 * math.sqrt(total * 0.2 * 0.8)
    full = {(r.organization_id, r.survey_id): r.est_participation_rate
            for r in approx_survey_participation(tables, 1.0).collect()}
    exact = tables.responses.where("survey_id IS NOT NULL").groupBy("organization_id", "survey_id").agg(
        {"submitted_at": "count", "*": "count"}
    ).collect()
    for r in exact:
        assert math.isclose(full[(r[0], r[1])], r["count(submitted_at)"] / r["count(1)"])


def _brute_force_clusters(path, min_shared):
    sql = """
    SELECT DISTINCT r.organization_id, f.source_id, f.filter_id
    FROM filterships f JOIN filters x ON x.id = f.filter_id
    JOIN responses r ON r.id = f.source_id AND r.organization_id = x.organization_id
    WHERE f.source_type = 'Response'
    """
    by_response, tags = {}, {}
    for org, rid, fid in duckdb_rows(sql, path)[1]:
        by_response.setdefault((org, rid), set()).add(fid)
        tags[fid] = org
    shared = {}
    for fids in by_response.values():
        for a in fids:
            for b in fids:
                if a < b:
                    shared[(a, b)] = shared.get((a, b), 0) + 1
    parent = {t: t for t in tags}

    def find(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for (a, b), n in shared.items():
        if n >= min_shared:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {t: find(t) for t in tags}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {t: (tags[t], groups[t], sizes[groups[t]]) for t in tags}


def test_tag_clusters_match_brute_force(spark):
    path = data_dir("odd")
    for min_shared in (5, 20):
        got = {r.filter_id: (r.organization_id, r.group_id, r.group_size)
               for r in tag_cooccurrence_groups(read_parquet_tables(spark, path), min_shared).collect()}
        assert got == _brute_force_clusters(path, min_shared)
