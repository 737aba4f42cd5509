"""Token alignment against a plain version that looks at every pair of tokens."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from insidertrail.llm import align, jobs

TEXTS = [
    None,
    "",
    " ",
    "One word, two  words.",
    "one word",
    "Ünïcode ΣΑΣ ½ 漢字かな 🙂 don't",
    "<|endoftext|> </s> <unk> <0x41>",
    "tab\tand\nlines\r\n",
    "a▁b",
    "x" * 3000,
    "ﬁ\u0000​",
    "one word",
    " ".join(f"the {n} thing{n % 7}s" for n in range(900)),
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return align.Vocabularies.read(*(os.path.join(folder, name) for name in jobs.ALIGNED_VOCABULARIES))


def plain_tokens(text):
    """Ids and bytes by the libraries that the vocabularies come from."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    byte = {chr(b if b in printable else next(spare)): b for b in range(256)}
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [
        (i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
        for i in second.encode(text)
    ]
    whole = (" " + text).encode()
    return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])


def spans(tokens):
    ends = np.cumsum([0, *(len(x) for _, x in tokens)]).tolist()
    return [(i, start, end) for (i, _), start, end in zip(tokens, ends, ends[1:], strict=False)]


@pytest.mark.parametrize("pairs_at_once", [align.PAIRS_AT_ONCE, 200])
def test_groups_links_and_counts(spark, vocabularies, pairs_at_once):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    got = {r.row.doc_id: r for r in align.aligned(docs, vocabularies, pairs_at_once=pairs_at_once).collect()}
    links, groups, held = {}, {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = map(spans, plain_tokens(text) if text else ([], []))
        links[i] = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        held.update(set(links[i]))
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups[i] = [
            "|".join(",".join(str(x) for x, s, e in side if start < e <= end) for side in (a, b))
            for start, end in zip([0, *cuts], cuts, strict=False)
        ]
        assert (got[i].n_a, got[i].n_b, got[i].n_links) == (len(a), len(b), len(links[i]))
        assert (got[i].n_groups, got[i].groups) == (len(groups[i]), ";".join(groups[i]))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for i in links:
        assert got[i].n_best == sum(held[pair] == highest[pair[0]] for pair in links[i])
        assert got[i].count_sum == sum(held[pair] for pair in links[i])


def test_halving_finds_every_common_end():
    rng = np.random.default_rng(4)
    for share in (0, 3, 300):
        a, b = (np.unique(rng.integers(0, 1 << 40, 5000)) for _ in "ab")
        b = np.unique(np.r_[b, rng.choice(a, share)])
        assert align.common_ends(a, b, leaf=4).tolist() == np.intersect1d(a, b).tolist()


def test_long_texts_are_cut_between_words(spark, vocabularies, monkeypatch):
    whole = align.Tokenizers(vocabularies).ids(TEXTS[-1])
    monkeypatch.setattr(align, "PIECE", 50)
    pieces = align.Tokenizers(vocabularies).ids(TEXTS[-1])
    assert [x.tolist() for x in whole] == [x.tolist() for x in pieces]


def test_empty_table(spark, vocabularies):
    assert align.aligned(spark.createDataFrame([], "doc_id long, text string"), vocabularies).count() == 0
