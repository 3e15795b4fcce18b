"""The word-wise encoder against the tokenizer itself, and packing against its rules."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vidpulse.llm import packing, tokens

ENCODER = tokens.Encoder(tokens.tokenizer_path(), most=200)
TOKENIZER = Tokenizer.from_file(tokens.tokenizer_path())


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t.,'!aesS1\x1c\x85\xa0\u200b\u3000<|>"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_encoder_equals_tokenizer(text):
    ids = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODER(text, None), "<u4").tolist() == ids


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="\n\n\n \taB1.", max_size=12))
def test_blank_lines_are_encoded_like_the_tokenizer_does(text):
    ids = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODER(text, None), "<u4").tolist() == ids


def test_special_tokens_and_marks():
    for text in ("a <|endoftext|> b", "<|endoftext|>", "no ***, it's### \"so\"... 'twas'", "<|endoftext |> é$$$ x%%%,"):
        assert np.frombuffer(ENCODER(text, None), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def check(bins, counts, capacity):
    held = Counter()
    for b in bins:
        assert 0 < sum(b.sizes) <= capacity
        for size in b.sizes:
            held[size] += b.times
    assert held == Counter({s: n for s, n in counts.items() if n})
    return sum(b.times for b in bins)


def fewest_bins(sizes, capacity):
    """Exact minimum by trying every assignment, largest items first."""
    best = len(sizes)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[i]:
                rest = list(rooms)
                rest.remove(room)
                go(i + 1, [*rest, room - sizes[i]])
        go(i + 1, [*rooms, capacity - sizes[i]])

    go(0, [])
    return best


def test_a_filling_is_also_taken_fewer_times_than_it_fits():
    assert check(packing.bin_completion({9: 2, 6: 5, 4: 4}, 17), {9: 2, 6: 5, 4: 4}, 17) == 4
    rng = random.Random(8)
    for _ in range(60):
        capacity = rng.randint(8, 20)
        counts = {size: rng.randint(1, 3) for size in rng.sample(range(2, capacity + 1), 3)}
        sizes = sorted(Counter(counts).elements(), reverse=True)
        assert check(packing.bin_completion(counts, capacity), counts, capacity) == fewest_bins(sizes, capacity)


def test_bin_completion_finds_the_minimum_of_small_cases():
    rng = random.Random(2)
    cases = [sorted((rng.randint(1, 20) for _ in range(9)), reverse=True) for _ in range(60)]
    cases += [list(c)[::-1] for c in combinations_with_replacement([3, 6, 7, 10], 6)]
    for sizes in cases:
        counts = Counter(sizes)
        assert check(packing.bin_completion(counts, 20), counts, 20) == fewest_bins(sizes, 20)


def test_bin_completion_beats_or_equals_best_fit():
    rng = random.Random(3)
    for low, high, n in ((1, 1024, 3000), (300, 500, 500), (5, 60, 2000), (1024, 1024, 7)):
        counts = Counter(rng.randint(low, high) for _ in range(n))
        fit = check(packing.best_fit(counts, 1024), counts, 1024)
        assert check(packing.bin_completion(counts, 1024), counts, 1024) <= fit
    assert packing.bin_completion({}, 1024) == []


def undominated(left, room, slack):
    """All undominated fillings by trying every number of every size."""
    found = set()
    for numbers in product(*(range(n + 1) for n in left.values())):
        held = dict(zip(left, numbers))
        waste = room - sum(size * n for size, n in held.items())
        if 0 <= waste <= slack:
            spare = [size for size in left if left[size] > held[size]]
            if not any(size <= waste or any(0 < size - own <= waste for own in held if held[own]) for size in spare):
                found.add((waste, tuple(sorted(size for size, n in held.items() for _ in range(n)))))
    return found


def test_fillings_are_all_undominated_ones():
    rng = random.Random(6)
    for _ in range(300):
        left = {size: rng.randint(1, 3) for size in rng.sample(range(1, 30), 5)}
        room, slack = rng.randint(1, 60), rng.randint(0, 12)
        found = [(waste, tuple(sorted(sizes))) for waste, sizes in filter(None, packing._fillings(left, room, slack))]
        assert len(found) == len(set(found)) and set(found) == undominated(left, room, slack)
        assert [waste for waste, _ in found] == sorted(waste for waste, _ in found)
    assert next(packing._fillings({400: 5, 125: 9}, 500, 100)) == (0, (125,) * 4)
    assert (0, (300, 300)) in packing._fillings({size: 2 for size in range(300, 425)}, 600, 0)


def test_packed_documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(("cat", "dog", "tree")) for _ in range(rng.choice((3, 40, 200, 700))))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "ant " * 2047), (503, "ant " * 2048), (7, "again"), (7, "again"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, piece int").repartition(3)
    found = packing.pack_documents(docs, capacity=256).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in found:
        by_sequence[r.sequence_id].append(r)
        by_doc[r.doc_id].append(r)
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    for doc_id, text in rows:
        if doc_id == 7:
            continue
        ids, end = ENCODER(text), 0
        for k, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, end)
            assert r.length == 256 or k == 0
            assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
            end += r.length
        assert 4 * end == len(ids)
    assert sum(r.start == 0 for r in by_doc[7]) == 3
    counts = Counter(r.length for r in found)
    assert len(by_sequence) == check(packing.bin_completion(counts, 256), counts, 256)


def test_nothing_to_pack(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
