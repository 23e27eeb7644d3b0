from itertools import combinations

from ordermart.operators.cooccurrence import find_cooccurring_pairs
from ordermart.sources.literals import literal_rows
from ordermart.sources.scratch import materialize
from tests.support import rows
from tests.volume.support import synthetic_id, shuffled_bytes


def test_candidate_pairs_are_shuffled_without_member_ids(spark):
    """Grid rows and columns form groups that share at most one member, so few pairs qualify."""
    grid = {(x, y): synthetic_id((x, y), 200) for x in range(40) for y in range(41)}
    memberships = [
        (group, member)
        for (x, y), member in grid.items()
        for group in (f"x{x}", f"y{y}")
    ]
    expected_members = sorted(grid[x, 0] for x in range(3))
    memberships += [("trio", member) for member in expected_members]
    df = materialize(literal_rows(spark, "g string, m string", memberships), "grid")
    pairs = []
    shuffle_size = shuffled_bytes(
        spark, lambda: pairs.extend(rows(find_cooccurring_pairs(df, "g", "m")))
    )
    assert pairs == [(*pair, 2) for pair in combinations(expected_members, 2)]
    assert shuffle_size < 10 * 200 * len(memberships)
