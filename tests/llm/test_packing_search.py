"""The packing search goes on for as long as it finds better packings."""

from __future__ import annotations

import random

from waterline.llm.packing import best_fit, evolve


def test_search_saves_sequences_where_best_fit_leaves_room():
    plain = searched = 0
    for seed in range(5):
        luck = random.Random(seed)
        lengths = [luck.randrange(500, 1100) for _ in range(1000)]
        best = evolve([], lengths, 2048, luck)[0]
        assert sorted(p for _, members in best for p in members) == list(range(1000))
        assert all(sum(lengths[p] for p in members) == fill <= 2048 for fill, members in best)
        plain += len(best_fit([], sorted(range(1000), key=lambda p: -lengths[p]), lengths, 2048))
        searched += len(best)
    assert plain - searched >= 7
