"""SentencePiece places, tokenizer alignment and whitening against the libraries, brute force and numpy, with odd rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from stationlab.llm import alignment, byte_bpe, pieces, secrets, whitening

# Made-up texts: null, empty, blank, with special strings, with U+2581, and random mixtures.
ODD = [None, "", " ", "  a  ", "a\n b", "\n", "x▁y", "é漢字🙂 x", "<|endoftext|> </s> <0x41>", "\x00a\x1c b", "don't y'all 12a3", "A" * 300, " " * 700]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["weather", "Station", "the", "fog", "é", "x1", "naïve", "\n", "rain."]
    mixed = ["".join(rng.choices("ab \n\t1'é.", k=rng.randint(1, 60))) for _ in range(60)]
    return ODD + mixed + [" ".join(rng.choices(words, k=n)) for n in (3, 40, 40, 3000)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    rows = [(i, t, None, "x") for i, t in enumerate(texts)] + [(None, "fog", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, block string")  # the last two clash with names used inside


def test_pieces_and_their_places(spark, texts):
    model = pieces.read_model(tokenizer("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = documents(spark, texts).select("text", pieces.encoder(model)("text").alias("c"))
    for row in coded.select("text", "c.*", pieces.decoder(model)("c.ids").alias("back")).collect():
        text = row.text or ""
        ids, places = np.frombuffer(row.ids, "<u4").tolist(), np.frombuffer(row.places, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert row.back == library.decode(ids)
        assert list(zip(places, places[1:]))[1:-1] == [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity"])
@pytest.mark.parametrize("remove_extra", [True, False])
def test_compiled_character_maps(texts, rule, remove_extra):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=remove_extra, escape_whitespaces=True
    )
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = pieces.Normalizer(spec.precompiled_charsmap, True, remove_extra, True)
    for text in [t or "" for t in texts] + ["ﬁne ① ㍿ é Ａ　Ｂ  ½", "　x  "]:
        want, origins = library.normalize(text, with_offsets=True)
        got, places = own.normalize(text)
        ends = [len(got[:i].encode()) for i in range(len(got) + 1)]
        assert got == want and places[ends].tolist() == [len(text[:i].encode()) for i in origins]


def links_of(text, a, b, sizes):
    """Tokens, groups and links of one text by walking both sides."""
    none = (0, 0, 0, 0), "", collections.Counter()
    if not text or "▁" in text:
        return none
    ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    ends = [np.cumsum([size[i] for i in own]).tolist() for own, size in zip(ids, sizes)]
    groups, links, at = [], collections.Counter(), [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        group = []
        for side in (0, 1):
            stop = ends[side].index(cut) + 1
            group.append(ids[side][at[side] : stop])
            at[side] = stop
        links.update((x, y) for x in group[0] for y in group[1])
        groups.append("|".join(",".join(map(str, g)) for g in group))
    return (len(ids[0]), len(ids[1]), len(groups), sum(links.values())), ";".join(groups), links


def test_alignment(spark, texts):
    ranks, model = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken")), pieces.read_model(tokenizer("piece_bpe_32k.model"))
    a, b = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    sizes = byte_bpe.codec(ranks).token_bytes, pieces.codec(model).piece_bytes
    sizes = {k: len(v) for k, v in sizes[0].items()}, list(map(len, sizes[1]))
    found = {i: links_of(t, a, b, sizes) for i, t in [*enumerate(texts), (None, "fog")]}
    held = collections.Counter(pair for _, _, links in found.values() for pair in links)
    most = collections.Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = {}
    for i, (counts, groups, links) in found.items():
        best = sum(n for pair, n in links.items() if held[pair] == most[pair[0]])
        want[i] = (*counts, best, sum(n * held[pair] for pair, n in links.items()), groups)
    docs = documents(spark, texts)
    assert {r[0]: tuple(r)[1:] for r in alignment.align(docs, ranks, model).collect()} == want
    short = {r.doc_id: r.groups for r in alignment.align(docs, ranks, model, digest=True).collect()}
    assert short == {i: hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "" for i, w in want.items()}
    assert alignment.align(docs.limit(0), ranks, model).count() == 0


def test_a_long_group_of_few_ids_stays_small():
    aligner = alignment.Aligner(byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken")), pieces.read_model(tokenizer("piece_bpe_32k.model")))
    rows, (pairs, _, _) = alignment.align_block(aligner, ["b" + "a" * 200_000], True)
    assert rows["n_links"][0] >= rows["n_a"][0] and len(pairs) < 50


def test_whitening(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 40)) * np.linspace(3, 1, 40)
    x[10:20] = x[3]
    odd = [None, [], [1.0, None] * 20, [float("nan")] * 40, [float("inf")] * 40]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<double>, n int")
    whole = np.floor(1024 * x).astype(np.int64) + 100_000
    n, totals = len(x), whole.sum(axis=0)
    centred = (n * whole - totals) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = whitening.whiten(df, block_rows=70).toPandas().sort_values(["component", "vec_id"])
    assert len(got) == 8 * n and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    assert got["deviation"].tolist() == ((n * whole - totals) ** 2).sum(axis=1).tolist() * 8
    own = got["whitened"].to_numpy().reshape(8, n).T
    assert np.abs(own * np.sign((own * want).sum(axis=0)) - want).max() < 1e-9
    assert got["explained"].unique() == pytest.approx(values[::-1][:8] / values.sum())
    for few in (df.limit(0), df.where("vec_id between 10 and 15")):  # no vectors, and equal ones
        assert whitening.whiten(few).count() == 0


def test_base_secrets_against_a_scan_in_python(spark):
    rng = random.Random(4)
    # Made-up texts full of credential-like pieces.
    parts = ["token", "Secret", "api_key", "apikey", "PASSWORD", '"', "'", " ", ":", "=", "AKIA", "ABCD0123EFGH4567", "deadbeef", "0123456789abcdef", "é", ", ", "x/y+z", "hunter2"]
    held = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)] + ["token=abcdef1 " * 2000, "", None]
    patterns = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    found = secrets.find_secrets(docs, [0.0] * len(secrets.ALPHABET) ** 2).select("doc_id", F.filter("secret_spans", lambda x: x["kind"] != "random").alias("s"))
    got = {r.doc_id: [(s.start, s.kind_no, s.end) for s in r.s] for r in found.collect()}
    for i, text in enumerate(held):
        assert got[i] == sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(patterns) for m in re.finditer(p, text or "") if ok(m))


def test_endless_runs_are_encoded():
    own = byte_bpe.codec(byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken")))
    for text in (" " * 2_000_000, "\n" * 2_000_000 + "x"):
        assert own.decode(own.encode(text)) == text.encode()
    rng = random.Random(9)
    for letters in ("ab", " \n", "a1'", "é漢", "abcdefgh"):
        text = "".join(rng.choices(letters, k=5000)) + " end"
        assert own.encode(text, 600) == own.encoding.encode_ordinary(text)
