"""Test approximate and ML queries against exact counts, brute-force results or held-out labels."""

import random
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from gesso.operators.clustering import cluster_profiles
from gesso.queries import all_queries, learning
from gesso.queries.matching import near_duplicate_paintings
from gesso.queries.statements import list_statement_names, prepend_shared_ctes
from gesso.queries.trends import approx_artists_per_style
from tests.support import (
    assert_same_rows,
    get_data_folder,
    create_large_table_session,
    read_inputs,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


def select(folder, sql):
    return [
        tuple(row.values())
        for row in run_sql(folder, prepend_shared_ctes(sql)).to_pylist()
    ]


def held_out(predictions_df):
    rows = predictions_df.collect()
    assert all(
        predicted is not None and (actual is None or row_id % 5 == 0)
        for row_id, actual, predicted in rows
    )
    return [(actual, predicted) for _, actual, predicted in rows if actual is not None]


@pytest.mark.parametrize(
    "name", sorted(set(all_queries()) - set(list_statement_names()))
)
def test_handles_edge_case_and_empty_inputs_across_plans(
    spark, odd_folder, empty_folder, name
):
    edge_case_df, empty_df = (
        all_queries()[name](spark, input_folder)
        for input_folder in (odd_folder, empty_folder)
    )
    assert (
        edge_case_df.collect()
        and not empty_df.collect()
        and edge_case_df.dtypes == empty_df.dtypes
    )
    assert_same_rows(
        all_queries()[name](create_large_table_session(spark), odd_folder).collect(),
        edge_case_df.collect(),
    )


def test_approx_artist_counts_are_within_tolerance(spark, folder):
    reference_rows = select(
        folder,
        """SELECT style_name, unnest(if(year IS NULL, [NULL], [NULL, year // 100 * 100])) AS century, artist_id
           FROM paintings JOIN painting_styles USING (painting_id) WHERE artist_id IS NOT NULL""",
    )
    artist_ids_by_group = defaultdict(list)
    for style, century, artist_id in reference_rows:
        artist_ids_by_group[style, century].append(artist_id)
    actual = approx_artists_per_style(spark, folder).collect()
    assert len(actual) == len(artist_ids_by_group)
    for style, century, painting_count, artist_count in actual:
        assert painting_count == len(artist_ids_by_group[style, century])
        assert artist_count == pytest.approx(
            len(set(artist_ids_by_group[style, century])), rel=0.03, abs=1
        )


def test_near_duplicates_match_brute_force(spark, folder):
    reference_pairs = select(
        folder,
        """SELECT a.row_id AS archive_row_id, g.row_id AS gallery_row_id,
                  len(list_intersect(a.tag_set, g.tag_set)) / len(list_distinct(a.tag_set || g.tag_set)) AS similarity
           FROM painting_rows a JOIN painting_rows g USING (key)
           WHERE a.source = 'archive' AND g.source = 'gallery' AND key <> ''
             AND len(a.tag_set) >= 3 AND len(g.tag_set) >= 3 AND similarity >= 0.75""",
    )
    actual_pairs = collect_sorted_rows(near_duplicate_paintings(spark, folder))
    assert set(actual_pairs) <= set(reference_pairs)
    assert [row_id for row_id, *_ in actual_pairs] == sorted(
        {row_id for row_id, *_ in reference_pairs}
    )


@pytest.mark.parametrize(
    "predict", [learning.predict_painting_style, learning.predict_artist_movement]
)
def test_classifiers_beat_majority_class_baseline(spark, folder, predict):
    outcomes = held_out(predict(spark, folder))
    baseline_accuracy = Counter(actual for actual, _ in outcomes).most_common(1)[0][
        1
    ] / len(outcomes)
    assert (
        mean(actual == predicted for actual, predicted in outcomes)
        > baseline_accuracy + 0.4
    )


def test_year_estimates_beat_median_baseline(spark, folder):
    outcomes = held_out(learning.estimate_painting_year(spark, folder))
    median_year = median(actual for actual, _ in outcomes)
    baseline_mae = mean(abs(actual - median_year) for actual, _ in outcomes)
    assert (
        mean(abs(actual - estimated) for actual, estimated in outcomes)
        < 0.15 * baseline_mae
    )


@pytest.mark.parametrize(
    ("predict", "table", "label", "decoy"),
    [
        (learning.predict_painting_style, "archive_paintings", "style", "Decoy"),
        (learning.estimate_painting_year, "archive_paintings", "date_year", "9999"),
        (learning.predict_artist_movement, "raw_artists", "movement", "Decoy"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_folder, tmp_path, predict, table, label, decoy
):
    tables = {
        name: read_inputs(sample_folder, name)
        for name in ("raw_artists", "archive_paintings")
    }
    for row in tables[table]:
        row[label] = (
            row[label]
            and row[label].split(",")[0].encode("ascii", "ignore").decode().lower()
        )
    baseline_df = predict(spark, write_inputs(tmp_path / "honest", **tables))
    tables[table] = [
        row if row["row_id"] % 5 else {**row, label: decoy} for row in tables[table]
    ]
    relabelled_df = predict(spark, write_inputs(tmp_path / "tampered", **tables))
    assert collect_sorted_rows(
        baseline_df, *baseline_df.columns[::2]
    ) == collect_sorted_rows(relabelled_df, *baseline_df.columns[::2])


def test_artists_are_assigned_to_nearest_centroid(spark, folder):
    artist_style_pairs = select(
        folder,
        """SELECT artist_id, style_id FROM paintings JOIN painting_styles USING (painting_id)
           WHERE artist_id IS NOT NULL""",
    )
    artist_ids, style_link_counts, clusters = np.array(
        collect_sorted_rows(learning.cluster_artists_by_style(spark, folder))
    ).T
    artists, styles = np.array(artist_style_pairs).T
    counts = np.zeros((len(artist_ids), styles.max() + 1))
    np.add.at(counts, (artist_ids.searchsorted(artists), styles), 1)
    assert counts.sum(axis=1).tolist() == style_link_counts.tolist() and set(
        clusters
    ) <= set(range(20))

    profiles = counts / style_link_counts[:, None]
    cluster_ids, cluster_indices = np.unique(clusters, return_inverse=True)
    distances = np.array(
        [
            ((profiles - profiles[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in cluster_ids
        ]
    )
    assigned_distances = distances[cluster_indices, np.arange(len(cluster_indices))]
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-12) >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_theme_discovery_separates_synthetic_topics(spark, tmp_path):
    rng = random.Random(9)
    topic_tags = [
        ["boat", "wave", "gull", "sail"],
        ["pear", "jug", "cloth", "knife"],
        ["saint", "halo", "dove", "lily"],
    ]
    paintings = [
        {"tags": ", ".join(rng.sample(topic_tags[n % 3], 3))} for n in range(600)
    ]
    folder = write_inputs(
        tmp_path, gallery_paintings=[*paintings, {"tags": "[]", "genre": " "}]
    )
    *tagged_rows, untagged_row = collect_sorted_rows(
        learning.discover_tag_themes(spark, folder, themes=6)
    )
    assert untagged_row == (601, None, None, None)
    true_topics_by_theme = defaultdict(set)
    for painting_id, theme, _, terms in tagged_rows:
        true_topics_by_theme[theme].add((painting_id - 1) % 3)
        assert terms.split(", ")[0] in topic_tags[(painting_id - 1) % 3]
    assert all(len(true_topics) == 1 for true_topics in true_topics_by_theme.values())


def test_assigns_theme_to_every_tagged_painting_with_large_vocabulary(spark, tmp_path):
    paintings = [
        {"tags": ", ".join(f"tag {10 * n + k}" for k in range(10))} for n in range(7000)
    ]
    themes_df = learning.discover_tag_themes(
        spark, write_inputs(tmp_path, gallery_paintings=paintings)
    )
    assert themes_df.dropna().count() == 7000


def test_clustering_raises_when_not_converged(spark):
    profiles = [(1, 0), (0.9, 0.1), (0.55, 0.45), (0.45, 0.55)]
    rows = [
        (n, feature, float(share))
        for n, profile in enumerate(profiles)
        for feature, share in zip("ab", profile)
    ]
    shares_df = spark.createDataFrame(rows, "id int, feature string, share double")
    with pytest.raises(RuntimeError, match="settled"):
        cluster_profiles(shares_df, 2, max_iterations=1)
    assert collect_sorted_rows(cluster_profiles(shares_df, 2)) == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
