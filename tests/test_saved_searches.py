import random

from tenderlake.operators.saved_searches import match_searches
from tenderlake.schemas import VALUE
from tests.building import at_hour, make_df, rows_of

NOTICES_SCHEMA = (
    f"n int, uf string, objeto_compra string, {VALUE} double, first_seen timestamp"
)
SEARCHES_SCHEMA = (
    "s int, uf string, search_term string, valor_min double, valor_max double"
)


def test_search_matches_equal_brute_force_results(spark, either_path):
    rng = random.Random(1)
    choice = rng.choice

    def random_text(length_bound: int) -> str | None:
        return choice(
            [None, *["".join(rng.choices("aç\n📌", k=rng.randrange(length_bound)))] * 4]
        )

    def random_value() -> float | None:
        return choice(
            [None, 0.0, -1e300, 1e300, 100.0, 100.0001, rng.uniform(-50, 5000)]
        )

    def random_interval() -> list:
        start = choice([0, 0.01, rng.uniform(-2000, 2000)])
        return [at_hour(start), at_hour(start + choice([0, 0.01, 30, 9000]))]

    states = ["SP"] * 20 + [None]
    notices = [
        (notice_id, choice(states), random_text(30), random_value(), *random_interval())
        for notice_id in range(300)
    ]
    searches = [
        (
            search_id,
            choice(states),
            random_text(7),
            random_value(),
            random_value(),
            *random_interval(),
        )
        for search_id in range(400)
    ]
    searches = [(*search[:-1], choice([None, search[-1]])) for search in searches]
    notices.append((-1, "AC", "a", 1.0, at_hour(0), at_hour(0)))
    searches.append((-1, "AC", None, None, None, at_hour(0), None))

    expected = [
        (notice_id, search_id)
        for notice_id, state, description, price, first_seen, last_seen in notices
        for search_id, search_state, term, min_price, max_price, active_from, active_to in searches
        if state and state == search_state
        if not term or term in (description or "")
        if min_price is None or (price is not None and price >= min_price)
        if max_price is None or (price is not None and price <= max_price)
        if last_seen >= active_from and (active_to is None or first_seen < active_to)
    ]
    matches_df = match_searches(
        make_df(spark, f"{NOTICES_SCHEMA}, last_seen timestamp", notices),
        make_df(
            spark,
            f"{SEARCHES_SCHEMA}, active_from timestamp, active_to timestamp",
            searches,
        ),
        ["uf"],
    )
    assert len(expected) > 1000 and rows_of(matches_df, "n", "s") == sorted(expected)
