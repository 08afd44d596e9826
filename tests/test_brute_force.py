"""Check queries that have no SQL equivalent against pure-Python reference implementations."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from offblock.defaults import CATEGORICAL_FEATURES, FEATURES
from offblock.functions.flights import ONTIME_KEY
from offblock.operators import network, quality
from offblock.queries import delays, features
from offblock.queries.quality import distinct_flights_estimate
from offblock.schemas import ONTIME
from tests.building import make_df, ontime, read_table
from tests.by_hand import gini_gain, is_known, is_usable, split_values
from tests.comparing import assert_same_rows


@pytest.fixture(params=["ordinary", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="module")
def network_rows(awkward_dir):
    """Return the edge-case archive plus a long one-way path, a slow direct edge, and a disconnected component."""
    stops = ["ATL", *(f"C{i}" for i in range(7)), "pool"]
    routes = [*zip(stops, stops[1:]), ("ISL", "AND"), ("SRC", "ATL")]
    extra_rows = [
        ontime(origin=origin, dest=dest, dep_delay_new=50.0) for origin, dest in routes
    ]
    return [
        *read_table(awkward_dir, "ontime_records"),
        *extra_rows,
        ontime(origin="C0", dest="C5", crs_elapsed_time=999.0),
    ]


def filter_non_null_routes(rows):
    return [row for row in rows if None not in (row["origin"], row["dest"])]


def test_delay_pagerank(spark, network_rows, either_plan):
    edges = Counter(
        (row["origin"], row["dest"])
        for row in filter_non_null_routes(network_rows)
        if row["origin"] != row["dest"]
        and is_known(row["dep_delay_new"])
        and row["dep_delay_new"] >= 40
    )
    out_degree = Counter(origin for origin, _ in edges.elements())
    in_degree = Counter(dest for _, dest in edges.elements())
    airports = {*out_degree, *in_degree}
    scores = dict.fromkeys(airports, 1 / len(airports))
    for _ in range(20):
        contribs = dict.fromkeys(
            airports,
            sum(scores[a] for a in airports if not out_degree[a]) / len(airports),
        )
        for (origin, dest), weight in edges.items():
            contribs[dest] += scores[origin] * weight / out_degree[origin]
        scores = {
            airport: 0.15 / len(airports) + 0.85 * contribs[airport]
            for airport in airports
        }

    expected = [
        (airport, scores[airport], in_degree[airport], out_degree[airport])
        for airport in airports
    ]
    assert_same_rows(
        network.delay_pagerank(make_df(spark, network_rows, ONTIME)), expected
    )


def test_shortest_paths(spark, network_rows, either_plan):
    durations = defaultdict(list)
    for row in filter_non_null_routes(network_rows):
        elapsed = row["crs_elapsed_time"]
        delay = row["arr_delay_new"]
        if (
            row["origin"] != row["dest"]
            and is_known(elapsed)
            and elapsed > 0
            and is_known(delay)
        ):
            durations[row["origin"], row["dest"]].append(elapsed + delay)
    direct_minutes = {route: fmean(minutes) for route, minutes in durations.items()}
    airports = {airport for route in direct_minutes for airport in route}

    def floyd_warshall(dist):
        for via in airports:
            for start in airports:
                for end in airports - {start}:
                    if (start, via) in dist and (via, end) in dist:
                        dist[start, end] = min(
                            dist.get((start, end), math.inf),
                            dist[start, via] + dist[via, end],
                        )
        return dist

    minutes = floyd_warshall(dict(direct_minutes))
    legs = floyd_warshall(dict.fromkeys(direct_minutes, 1))
    assert legs["C0", "C5"] == 1 and minutes["C0", "C5"] < direct_minutes["C0", "C5"]
    expected = [
        (*pair, minutes[pair], legs[pair], direct_minutes.get(pair)) for pair in minutes
    ]
    assert_same_rows(
        network.find_shortest_paths(make_df(spark, network_rows, ONTIME)), expected
    )


def test_delay_quantiles(spark, awkward_dir, either_plan):
    groups = defaultdict(list)
    for row in filter_non_null_routes(read_table(awkward_dir, "ontime_records")):
        if is_known(row["dep_delay_new"]):
            for group in [
                (row["origin"], row["dest"]),
                (row["origin"], None),
                (None, None),
            ]:
                groups[group].append(row["dep_delay_new"])
    expected = [
        (
            *group,
            len(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in (0.5, 0.9, 0.99, 1)
            ),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(delays.route_delay_quantiles(spark, awkward_dir), expected)


def test_best_splits(spark, awkward_dir, either_plan):
    rows = list(filter(is_usable, read_table(awkward_dir, "train_flights")))
    best_splits = {
        row.feature: row
        for row in features.best_split_per_feature(spark, awkward_dir).collect()
    }
    assert set(best_splits) == set(FEATURES)
    for feature, split in best_splits.items():
        gains = {
            value: gini_gain(rows, feature, value)
            for value in split_values(rows, feature)
        }
        assert (
            split.threshold if feature in CATEGORICAL_FEATURES else split.category
        ) is None
        split_value = (
            split.category if feature in CATEGORICAL_FEATURES else split.threshold
        )
        assert split.gain == pytest.approx(max(gains.values())) == gains[split_value]


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    groups = defaultdict(list)
    for row in read_table(awkward_dir, "ontime_records"):
        if None not in (key := tuple(row[name] for name in ONTIME_KEY)):
            groups[row["origin"]].append(key)
            groups[None].append(key)
    expected = [
        (origin, len(keys), len(set(keys)), len({(key[0], key[-1]) for key in keys}))
        for origin, keys in groups.items()
    ]
    assert_same_rows(distinct_flights_estimate(spark, awkward_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def get_estimates(n_copies):
        constant_cols = {name: F.lit(ontime()[name]) for name in ONTIME_KEY}
        records = spark.range(0, 200_000 * n_copies, 1, n_copies + 1).withColumns(
            constant_cols | {"fl_num": (F.col("id") % 200_000).cast("string")}
        )
        return {
            row.flights for row in quality.distinct_flight_estimates(records).collect()
        }

    (estimate,) = get_estimates(1) | get_estimates(3)
    assert estimate == pytest.approx(200_000, rel=0.03)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (delays.airport_delay_rank, []),
        (delays.quickest_connections, []),
        (delays.route_delay_quantiles, [(None, None, 0, None, None, None, None)]),
        (distinct_flights_estimate, [(None, 0, 0, 0)]),
        (
            features.best_split_per_feature,
            [(feature, 0.0, None, None) for feature in FEATURES],
        ),
        (features.stratified_sample, []),
    ],
)
def test_empty_tables(spark, empty_dir, query, expected):
    assert_same_rows(query(spark, empty_dir), expected)
