import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

from ordermart.models import queries
from ordermart.models.recommendations import PRIOR_BUYERS
from tests.support import recorded_scans, rows
from tests.test_models import write_sales_shop


def brute_force(histories, n):
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    pair_counts = Counter(
        frozenset(pair) for history in histories.values() for pair in pairwise(history)
    )
    for buyer, history in histories.items():
        ranked = sorted(
            (
                -max(
                    pair_counts[frozenset((product, candidate))]
                    / (buyer_counts[product] + PRIOR_BUYERS)
                    for product in history
                ),
                -buyer_counts[candidate],
                candidate,
            )
            for candidate in buyer_counts.keys() - history
        )
        yield from (
            (buyer, rank, candidate)
            for rank, (*_, candidate) in enumerate(ranked[:n], 1)
        )


def test_recommendations_match_brute_force_and_materialize_only_top_candidates(
    spark, tmp_path
):
    rng = random.Random(2)
    catalog = [f"p{n}" for n in range(45)]
    sizes = [45, 44, 40, 30, *rng.choices(range(1, 9), k=60)]
    histories = {f"b{n}": rng.sample(catalog, size) for n, size in enumerate(sizes)}
    sales = [
        (buyer, product, date(2023, 1, 1) + timedelta(day), 1)
        for buyer, history in histories.items()
        for day, product in enumerate(history)
    ]
    result_df = queries.product_recommendations(
        spark, write_sales_shop(tmp_path, sales), n=2
    )
    with recorded_scans(spark) as scans:
        assert rows(result_df) == sorted(brute_force(histories, 2))
    assert (
        0
        < sum(rows_read for scan, rows_read in scans if "/proposals-" in scan)
        <= 2 * len(histories)
    )
