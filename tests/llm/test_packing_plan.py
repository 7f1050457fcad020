import random

from blotter.llm.packing import pack_plan


def unroll(plan):
    """Items of every sequence as (offset, size), and the ranks seen per size."""
    sequences, ranks = {}, {}
    for size, first, end, each, sequence, offset in plan:
        for rank in range(first, end):
            step = rank - first
            sequences.setdefault(sequence + step // each, []).append((offset + step % each * size, size))
            ranks.setdefault(size, []).append(rank)
    return sequences, ranks


def check(counts, capacity):
    plan, n = pack_plan(counts, capacity)
    sequences, ranks = unroll(plan)
    assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(k)) for s, k in counts.items() if k}
    assert sorted(sequences) == list(range(n))
    for items in sequences.values():
        end = 0
        for offset, size in sorted(items):
            assert offset == end
            end += size
        assert end <= capacity
    return n


def fewest(sizes, capacity):
    """The fewest sequences, by trying every way (for a handful of items)."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best and i < len(sizes):
            return
        if i == len(sizes):
            best = min(best, len(rooms))
            return
        for room in set(rooms):
            if room >= sizes[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - sizes[i]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_every_item_has_one_place_and_no_gap():
    rnd = random.Random(5)
    for _ in range(400):
        capacity = rnd.choice([1, 7, 20, 64])
        counts = {rnd.randint(1, capacity): rnd.choice([0, 1, 2, 3, 50]) for _ in range(rnd.randint(0, 12))}
        n = check(counts, capacity)
        assert n >= -(-sum(s * k for s, k in counts.items()) // capacity)


def test_close_to_the_fewest_sequences():
    rnd = random.Random(7)
    over = 0
    for _ in range(150):
        sizes = sorted((rnd.randint(1, 20) for _ in range(rnd.randint(1, 9))), reverse=True)
        n, least = check({s: sizes.count(s) for s in sizes}, 20), fewest(sizes, 20)
        assert least <= n <= least + 1
        over += n - least
    assert over <= 3


def test_perfect_pairs_are_found_among_many():
    assert check({1500: 1000, 548: 1000, 1024: 501, 2048: 3}, 2048) == 1000 + 251 + 3
