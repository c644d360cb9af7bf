"""Compare the generic operators with brute-force results, with and without hot keys."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenderlake.operators.components import find_component_roots
from tenderlake.operators.joins import broadcast_if_small, salted_join
from tenderlake.operators.ordered import (
    SLICE,
    join_next_event,
    with_running_aggregates,
    compute_median_bounds,
    with_global_row_number,
    running_max,
    running_sum,
    slice_hot_groups,
)
from tenderlake.operators.rules import classify_by_rules
from tenderlake.schemas import KEY, SECTOR_RULE
from tests.building import make_df, sort_rows, rows_of


def make_skewed_rows(count: int = 400) -> list[tuple]:
    """Return (key, position, value) rows with a hot key, a null key, rare keys and null values."""
    rng = random.Random(7)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(80)}"]),
            position,
            rng.choice([None, 5, rng.randrange(100)]),
        )
        for position in rng.sample(range(count), count)
    ]


def test_running_aggregates_cover_exactly_the_preceding_rows(spark, either_path):
    rows = make_skewed_rows()
    sliced_df = slice_hot_groups(
        make_df(spark, "k string, t int, v int", rows), ["k"], ["t"]
    )
    value_col = F.col("v")
    result_df = with_running_aggregates(
        sliced_df, ["k"], ["t"], sum=running_sum(value_col), top=running_max(value_col)
    )

    expected = []
    for key, position, _ in rows:
        preceding_values = [
            v for k, t, v in rows if k == key and t < position and v is not None
        ]
        expected.append(
            (position, sum(preceding_values), max(preceding_values, default=None))
        )
    assert rows_of(result_df, "t", "sum", "top") == sort_rows(expected)


def test_hot_group_of_identical_rows_is_split_across_tasks(spark):
    duplicates_df = spark.range(60_000).select(
        F.lit("hot").alias("k"), F.lit(1).alias("t")
    )
    slice_sizes = rows_of(
        slice_hot_groups(duplicates_df, ["k"], ["t"]).groupBy(SLICE).count(), "count"
    )
    assert sum(size for (size,) in slice_sizes) == 60_000
    assert max(slice_sizes)[0] < 15_000


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    values = random.Random(3).sample(range(10_000), 500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_rows = rows_of(
            with_global_row_number(make_df(spark, "v int", zip([*values, None])), ["v"])
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_rows == [
        (v, row_number, 501) for row_number, v in enumerate([None, *sorted(values)], 1)
    ]


def test_median_bounds_are_exact(spark, either_path):
    rows = make_skewed_rows()
    values_by_key = {
        key: [v for k, _, v in rows if k == key and v is not None] for key, _, _ in rows
    }
    assert rows_of(
        compute_median_bounds(
            make_df(spark, "k string, t int, v int", rows), ["k"], "v"
        )
    ) == (
        sort_rows(
            (
                key,
                len(values),
                statistics.median_low(values),
                statistics.median_high(values),
            )
            for key, values in values_by_key.items()
            if values
        )
    )


def test_next_event_is_strictly_later(spark, either_path):
    rows = [
        (key or "other", position // 4, position)
        for key, position, _ in make_skewed_rows()
    ]
    probes, events = rows[::2], rows[1::2]
    result_df = join_next_event(
        make_df(spark, "k string, t int, probe int", probes),
        make_df(spark, "k string, t int, event int", events),
        ["k"],
        "t",
    )
    assert rows_of(result_df, "probe", "next_event.event") == sort_rows(
        (
            probe,
            min(
                (event for k, t, event in events if k == key and t > time), default=None
            ),
        )
        for key, time, probe in probes
    )


def test_salted_join_matches_inner_join(spark, either_path):
    left = make_skewed_rows()
    right = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("alone", 5)]
    result_df = salted_join(
        make_df(spark, "k string, t int, v int", left),
        make_df(spark, "k string, w int", right),
        ["k"],
    )
    assert rows_of(result_df) == sort_rows(
        (*row, w)
        for row in left
        for key, w in right
        if key is not None and key == row[0]
    )


@pytest.mark.parametrize(("count", "is_marked"), [(10, True), (11, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(
    spark, capsys, count, is_marked
):
    broadcast_if_small(spark.range(count), max_rows=10).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == is_marked


def test_connected_components_handle_long_chains_and_hubs(spark, either_path):
    rng = random.Random(5)
    chain = rng.sample(range(60), 60)
    edges = list(zip(chain, chain[1:])) + [(150, spoke) for spoke in range(100, 140)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    result_df = find_component_roots(
        make_df(spark, "one int, other int", edges + edges[:5] + [(999, 999)])
    )
    assert rows_of(result_df) == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


RULES = [
    (1, "a", 20, "Whole", "TI", "word"),
    (2, "a", 20, "Start", "obra", "word_start"),
    (3, "a", 10, "First", "c++", "word_start"),
    (4, "a", 30, "Any", "(item", None),
    (5, "a", 1, "Never", "", "anywhere"),
    (6, "a", 30, "Dotted", "t.i.", "anywhere"),
    (7, "only blanks", 1, "Never", None, "word"),
]
RULE_CASES = {
    "ti": 1,
    "buriti e TI.": 1,
    "tinta": None,
    "ti2": None,
    "çti": None,
    "𝒜ti": None,
    "📌ti": 1,
    "cobra\nobras": 2,
    "obra de ti": 1,
    "ti em C++17": 3,
    "lote(item 3)": 4,
    "txix": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("max_inlined_rules", [500, 0], ids=["inlined", "joined"])
def test_rules_match_literally_by_priority_and_word_boundaries(
    spark, max_inlined_rules
):
    notices_df = make_df(
        spark, f"{KEY} int, objeto_compra string", enumerate(RULE_CASES)
    )
    rules_df = make_df(spark, SECTOR_RULE, RULES)
    labels = {rule[0]: rule[3] for rule in RULES} | {None: "Outros"}

    result_df = classify_by_rules(
        notices_df, rules_df, max_inlined_rules=max_inlined_rules
    )
    assert rows_of(
        result_df, "rule_set", "objeto_compra", "rule_id", "rule_label"
    ) == sort_rows(
        [("a", text, rule_id, labels[rule_id]) for text, rule_id in RULE_CASES.items()]
        + [("only blanks", text, None, "Outros") for text in RULE_CASES]
    )

    unknown_rule_set_df = classify_by_rules(
        notices_df, rules_df, "unknown", max_inlined_rules
    )
    assert Counter(rows_of(unknown_rule_set_df, "rule_set", "rule_label")) == {
        ("unknown", "Outros"): len(RULE_CASES)
    }


def test_joined_and_inlined_rules_agree_on_special_characters(spark, either_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "ab",
        "É",
        "𝒜",
        "📌",
        "7",
        " ",
        " ",
        "\n",
        ".",
        "(",
        "+",
        "$",
        "\\",
        "\\E",
        "#",
    ]

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))

    modes = ["word", "word_start", "anywhere"]
    rows = [
        (n, f"set {n % 40}", n % 7, f"label {n}", random_text(4), modes[n % 3])
        for n in range(200)
    ]
    rules_df = make_df(spark, SECTOR_RULE, rows)
    texts = [random_text(40) for _ in range(150)]
    notices_df = make_df(spark, f"{KEY} int, objeto_compra string", enumerate(texts))

    inlined_df, joined_df = (
        classify_by_rules(notices_df, rules_df, None, inline_limit)
        for inline_limit in (500, 0)
    )
    assert inlined_df.select("rule_id").distinct().count() > 50
    assert rows_of(joined_df) == rows_of(inlined_df)
