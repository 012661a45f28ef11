"""Tests for approximate and ML jobs: estimates are checked against exact values, models against held-out data."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from greenledger.catalog import JOBS
from greenledger.plans.emissions.sql import AIR_EMISSIONS_WIDE, RELEASES
from greenledger.plans.emissions.substances import AIR_RELEASE
from greenledger.plans.threats.sql import WITH_RECORDS
from greenledger.plans.threats.suggestions import CodeRecommender
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    get_reference_sql,
)


@pytest.fixture(scope="module")
def code_sets(dirty_dir) -> dict[str, list[str]]:
    """Return the sorted, distinct valid impact codes for each site."""
    query = f"{WITH_RECORDS} SELECT sitecode, list_sort(list(DISTINCT impactcode)) FROM valid GROUP BY 1"
    return dict(collect_rows(run_sql(query, dirty_dir)))


def metrics(output_dir: Path, job_name: str) -> dict:
    return json.loads((output_dir / "metrics" / f"{job_name}.json").read_text())


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_empty_tables(spark, empty_dir, name):
    expected = [("ALL", None, None, 0, 0)] if name == "approx_sites_per_threat" else []
    assert collect_rows(JOBS[name](spark, empty_dir)) == expected


def test_approx_site_counts_are_within_tolerance(spark, dirty_dir):
    exact_sql = f"""{WITH_RECORDS}
    SELECT impactcode, country_code, count(*), count(DISTINCT sitecode) FROM marked WHERE listed
    GROUP BY GROUPING SETS (impactcode, country_code, ())"""
    exact_counts = {
        row[:2]: row[2:] for row in collect_rows(run_sql(exact_sql, dirty_dir))
    }
    estimates = collect_rows(JOBS["approx_sites_per_threat"](spark, dirty_dir))
    assert len(estimates) == len(exact_counts)
    for _, code, country, record_count, site_count in estimates:
        assert record_count == exact_counts[code, country][0]
        assert site_count == pytest.approx(
            exact_counts[code, country][1], rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, dirty_dir):
    exact_sql = f"""SELECT nazev_latky, list(amount ORDER BY amount) FROM ({RELEASES})
    WHERE nazev_typu_uniku = '{AIR_RELEASE}' AND amount IS NOT NULL GROUP BY 1"""
    amounts_by_substance = dict(collect_rows(run_sql(exact_sql, dirty_dir)))
    estimates = collect_rows(JOBS["approx_release_quantiles"](spark, dirty_dir))
    assert len(estimates) == len(amounts_by_substance)
    for substance, report_count, max_amount, *quantiles in estimates:
        amounts = amounts_by_substance[substance]
        assert (report_count, max_amount) == (len(amounts), amounts[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * report_count)
            max_rank = math.ceil((probability + 0.005) * report_count)
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_intensity_model_beats_majority_class_baseline(spark, dirty_dir, tmp_path):
    result = JOBS["intensity_model"](spark, dirty_dir, str(tmp_path)).toArrow()
    expected_sql = f"""{WITH_RECORDS} SELECT sitecode, impactcode, occurrence, impact_type, intensity,
    if(intensity IN ('HIGH', 'MEDIUM', 'LOW'), if(right(sitecode, 1) IN ('0', '1'), 'TEST', 'TRAIN'), 'UNLABELLED')
    FROM valid"""
    assert_same_rows(
        result.drop_columns(["predicted"]), run_sql(expected_sql, dirty_dir)
    )

    records = result.to_pandas().assign(country=lambda pdf: pdf.sitecode.str[:2])
    features = ["impactcode", "occurrence", "impact_type", "country"]
    assert set(records.predicted) == {"HIGH", "MEDIUM", "LOW"}
    assert records.groupby(features, dropna=False).predicted.nunique().max() == 1

    training = records[records.split == "TRAIN"]
    test = records[records.split == "TEST"]
    majority_class_by_code = pd.crosstab(
        training.impactcode, training.intensity
    ).idxmax(axis=1)
    baseline = (
        test.impactcode.map(majority_class_by_code).fillna("MEDIUM") == test.intensity
    ).mean()
    accuracy = (test.predicted == test.intensity).mean()
    assert accuracy > baseline + 0.03
    assert list(metrics(tmp_path, "intensity_model").values()) == pytest.approx(
        [len(test), accuracy, baseline]
    )


def test_sites_are_assigned_to_nearest_centroid(spark, dirty_dir, code_sets):
    sites = (
        JOBS["site_threat_clusters"](spark, dirty_dir)
        .toArrow()
        .to_pandas()
        .set_index("sitecode")
    )
    assert sites.codes.to_dict() == {
        site: len(codes) for site, codes in code_sets.items() if len(codes) >= 3
    }
    assert set(sites.cluster) == set(range(6))

    counts = pd.DataFrame(
        [Counter(code[0] for code in code_sets[site]) for site in sites.index],
        sites.index,
    ).fillna(0)
    profiles = counts.div(sites.codes, axis=0)
    centroids = profiles.groupby(sites.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(sites)), sites.cluster]
    assert sites.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99


def test_size_classes_are_nearly_optimal(spark, dirty_dir, tmp_path):
    result = JOBS["emitter_size_classes"](spark, dirty_dir, str(tmp_path)).toArrow()
    totals_sql = f"SELECT icp, provozovna, celkem_mnozstvi FROM ({AIR_EMISSIONS_WIDE}) WHERE celkem_mnozstvi > 0"
    assert_same_rows(result.select([0, 1, 2]), run_sql(totals_sql, dirty_dir))

    emitters = result.to_pandas().sort_values("celkem_mnozstvi")
    assert emitters.weight.is_monotonic_increasing
    assert set(zip(emitters.size_class, emitters.weight)) == {
        ("MALE", 1),
        ("STREDNI", 2),
        ("VELKE", 3),
    }
    class_breaks = emitters.groupby("weight").celkem_mnozstvi.min().tolist()[1:]
    assert list(metrics(tmp_path, "emitter_size_classes").values()) == pytest.approx(
        class_breaks
    )

    log_totals = np.log(emitters.celkem_mnozstvi)
    prefix_sums = np.cumsum([0.0, *log_totals])
    num_emitters = len(log_totals)
    first_cuts, second_cuts = (cut + 1 for cut in np.triu_indices(num_emitters - 1, 1))
    class_bounds = (
        (0, first_cuts),
        (first_cuts, second_cuts),
        (second_cuts, num_emitters),
    )
    explained_ss = sum(
        (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
        for start, end in class_bounds
    )
    actual_sse = (
        (log_totals - log_totals.groupby(emitters.weight).transform("mean")) ** 2
    ).sum()
    assert actual_sse <= 1.01 * ((log_totals**2).sum() - explained_ss.max())


def test_suggestions_beat_popularity_baseline_on_held_out_codes(
    spark, dirty_dir, code_sets, tmp_path
):
    held_out = {
        site: codes[(len(codes) - 1) // 2]
        for site, codes in code_sets.items()
        if len(codes) >= 5
    }
    observed = {
        site: set(codes) - {held_out.get(site)} for site, codes in code_sets.items()
    }
    suggestions = collect_rows(
        JOBS["unreported_threat_suggestions"](spark, dirty_dir, str(tmp_path))
    )
    assert sorted(row[:2] for row in suggestions) == [
        (site, rank) for site in sorted(held_out) for rank in range(1, 6)
    ]
    assert len({(site, code) for site, _, code, _ in suggestions}) == len(suggestions)
    assert all(
        code not in observed[site] and hit == (code == held_out[site])
        for site, _, code, hit in suggestions
    )

    code_counts = Counter(code for codes in observed.values() for code in codes)
    popular_codes = sorted(code_counts, key=lambda code: (-code_counts[code], code))
    baseline_hits = sum(
        held_out[site]
        in [code for code in popular_codes if code not in observed[site]][:5]
        for site in held_out
    )
    hits = sum(row[3] for row in suggestions)
    assert hits > 1.3 * baseline_hits
    job_metrics = metrics(tmp_path, "unreported_threat_suggestions")
    assert list(job_metrics.values()) == pytest.approx(
        [len(held_out), hits / len(held_out), baseline_hits / len(held_out)]
    )


def test_suggestions_are_top_scoring_codes(spark):
    rng = np.random.default_rng(7)
    vocabulary = [f"C{i:02d}" for i in range(30)]
    code_pools = [vocabulary[start : start + 8] for start in rng.integers(0, 18, 150)]
    sampled_sets = [sorted(set(rng.choice(pool, 4).tolist())) for pool in code_pools]
    sites_df = create_df(
        spark,
        "sitecode int, codes array<string>",
        enumerate([*sampled_sets, vocabulary[:28], vocabulary[:1], []]),
    )
    model = CodeRecommender(
        sites_df, create_df(spark, "code string", [(code,) for code in vocabulary])
    )
    reports = [*sampled_sets, vocabulary[:28], vocabulary[:1], []]
    cooccurrences = Counter(
        (code_a, code_b) for report in reports for code_a in report for code_b in report
    )

    def score(report: list[str], candidate: str) -> float:
        frequency = (cooccurrences[candidate, candidate] + 0.5) / (len(reports) + 1)
        evidence = sum(
            math.log1p(cooccurrences[code, candidate] / (100 * frequency))
            for code in report
        )
        return math.log(frequency) + evidence / math.sqrt(max(1, len(report)))

    suggestions = collect_rows(model.suggest(sites_df, 5).drop("codes"))
    ranked_scores = (
        sorted(score(report, code) for code in set(vocabulary) - set(report))[::-1]
        for report in reports
    )
    assert_same_rows(
        [(site, rank, score(reports[site], code)) for site, rank, code in suggestions],
        [
            (site, rank, value)
            for site, scores in enumerate(ranked_scores)
            for rank, value in enumerate(scores[:5], 1)
        ],
    )
