"""Corpus operators against plain versions of the same rules, on small invented texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarterdeck.llm import (decontamination, language, line_labels, near_duplicates, personal_data, pieces, quality_rank,
                             repeated_bytes, repeated_phrases, repeats, token_files)
from quarterdeck.llm.arrays import word_bounds, word_hashes
from quarterdeck.sources.sinks import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [None, "", " \n\t ", "one", "one two three", "one two three", "x" * 300, "abcdefg" * 100, "é ü 你好 😀 ▁ a  b",
         PASSAGE, f"before {PASSAGE} after", f"{PASSAGE} {PASSAGE}", LONG, LONG + " tail", "a\nb\tc\x0bd", "0123456789" * 45]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows with a repeated row and extra columns whose names operators use inside."""
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({c: F.lit(1) for c in ("id", "ids", "_text", "node", "anchor", "score", "n_words", "spans", "edges")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_pieces_equal_the_library(docs, empty):
    model = pieces.tokenizer_file(pieces.MODEL)
    library = SentencePieceProcessor(model_proto=model)
    found = pieces.decode_pieces(pieces.encode_pieces(docs)).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert row["ids"] == library.encode(TEXTS[row["doc_id"]] or "")
        assert row["decoded"] == library.decode(row["ids"])
    assert pieces.decode_pieces(pieces.encode_pieces(empty)).count() == 0


def test_token_files_hold_every_document(spark, docs, empty):
    library = Tokenizer.from_str(token_files.tokenizer_file(token_files.TOKENIZER).decode())
    folder = fresh_dir(spark, "sequences-test")
    token_files.write_sequences(docs.where("doc_id != 5"), folder, length=64)
    start = 0
    for row in token_files.read_documents(spark, folder).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    local = folder.removeprefix("file:").replace("//", "/")
    names = [r["file"] for r in spark.read.parquet(f"{folder}/manifest").orderBy("shard").collect()]
    before = pa.total_allocated_bytes()
    table = token_files.open_sequences(os.path.join(local, names[0]))
    assert len(table["input_ids"][0]) == 64 and pa.total_allocated_bytes() == before  # a view of the file
    nothing = fresh_dir(spark, "sequences-test")
    token_files.write_sequences(empty, nothing)
    assert token_files.read_documents(spark, nothing).count() == 0


def _without_earlier_windows(size):
    seen, out = set(), {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g).encode())
    return out


@pytest.fixture(params=[repeats.CROWDED, 1])
def crowded(request, monkeypatch):
    """Runs that crowd an anchor: as many as in production, or any two."""
    monkeypatch.setattr(repeats, "CROWDED", request.param)


def test_phrases_that_started_earlier_go(docs, empty, crowded):
    expected = _without_earlier_windows(20)
    for row in repeated_phrases.remove_repeated_phrases(docs.where("doc_id != 5")).collect():
        assert (row["n_words"], row["n_removed"], bytes(row["kept"])) == expected[row["doc_id"]]
    assert repeated_phrases.remove_repeated_phrases(empty).count() == 0


def test_bytes_found_elsewhere_go(docs, empty, crowded):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS) if i != 5}
    places = Counter(b[at:at + 200] for b in data.values() for at in range(len(b) - 199))
    for row in repeated_bytes.remove_repeated_bytes(docs.where("doc_id != 5")).collect():
        own = data[row["doc_id"]]
        gone = np.zeros(len(own) + 1, bool)
        for at in range(len(own) - 199):
            if places[own[at:at + 200]] > 1:
                gone[at:at + 200] = True
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
        kept = bytes(b for b, g in zip(own, gone) if not g)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(own), int(gone.sum()), spans, kept)
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_hot_anchor_spans_several_shards(monkeypatch):
    """One anchor with more text than a shard gives the same windows as one shard."""
    bodies = [f"{i % 7} ".encode() + PASSAGE.encode()[:210] + str(i).encode() for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"anchor": [1] * 40, "id": list(range(40)), "first": pa.array([0] * 40, pa.int32()),
                                        "windows": pa.array([len(b) - 199 for b in bodies], pa.int32()), "body": bodies})
    assert len(list(repeats.by_anchor([batch], 1000))) == 1  # rows of one batch and anchor stay together
    rows = [batch.slice(i, 1) for i in range(40)]

    def places(search):
        return {(i, f + k) for b in search for i, f, n in zip(*(c.to_pylist() for c in b.columns)) for k in range(n)}

    whole = places(repeated_bytes._edge_spans(200)(iter(rows)))
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 1000)
    assert places(repeated_bytes._edge_spans(200)(iter(rows))) == whole and whole


def test_words_that_mirror_each_other_differ():
    """Sequences of this shape get equal polynomial hashes modulo any power of two."""
    bits = [bin(i).count("1") & 1 for i in range(4096)]
    data = np.frombuffer(" ".join("".join(x[b] for b in bits) for x in ("ab", "ba", "ab")).encode(), np.uint8)
    one, two, three = word_hashes(data, *word_bounds(data, np.array([0, len(data)]))[:2])
    assert one == three != two


def test_word_hashes_depend_on_the_word_alone():
    random = np.random.default_rng(2)
    words = ["".join(random.choice(["a", "b"], n)) for n in [*random.integers(1, 12, 500), *range(1, 140)]]
    seen = {}
    for text in (" ".join(words), "x " + " ".join(reversed(words))):
        data = np.frombuffer(text.encode(), np.uint8)
        for word, value in zip(text.split(), word_hashes(data, *word_bounds(data, np.array([0, len(data)]))[:2]).tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_suffix_array_sorts_suffixes():
    data = np.frombuffer(b"abracadabra abracadabra" * 3, np.uint8)
    order = repeated_bytes.suffix_array(data, len(data))
    text = data.tobytes()
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))
    shared = repeated_bytes.common_prefixes(data, order, len(data))
    for a, b in zip(order[:-1], order[1:]):
        assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def _similar(a, b):
    return 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    base = [f"t{i}" for i in range(120)]
    texts = {i: t for i, t in enumerate(TEXTS) if i != 12 and i != 13}
    for k in range(30):  # copies with a few changed words, some of which are linked only through others
        copy = list(base)
        for j in range(k % 6):
            copy[(17 * j + 5 * k) % 120] = f"new{k}_{j}"
        texts[100 + k] = " ".join(copy).upper() if k % 2 else " ".join(copy)
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[at:at + 4]) for at in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and group[b] < group[a] and _similar(sets[a], sets[b]):
                    group[a] = group[b]
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(frame, words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(docs).count() == len(TEXTS) + 1
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_posterior_bound_keeps_similar_pairs():
    least = near_duplicates.least_matches(0.8, 1e-5, 80)
    assert least == sorted(least) and 30 < least[-1] < 64


def test_paraphrased_items_are_found(spark, docs, empty):
    random = np.random.default_rng(3)
    words = [f"word{i}" for i in range(3000)]
    clean = [" ".join(random.choice(words, 200)) for _ in range(80)]
    items = [" ".join(random.choice(words, 30)) for _ in range(5)]
    changed = [" ".join("other" if j % 7 == 3 else w for j, w in enumerate(item.split())) for item in items]
    rows = list(enumerate(clean)) + [(100 + i, f"{clean[i]} {text} {clean[i + 1]}") for i, text in enumerate(changed)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.find_benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + i, i) for i in range(5)}
    assert decontamination.find_benchmark_leaks(docs, benchmark).count() == 0
    assert decontamination.find_benchmark_leaks(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_leaks(docs, benchmark.where("false")).count() == 0


def _leaks(spark, texts, items):
    docs, benchmark = (spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for x, name in ((texts, "doc_id"), (items, "item_id")))
    return sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_leaks(docs, benchmark).collect())


def _random_texts(seed, *sizes):
    random = np.random.default_rng(seed)
    return [" ".join(f"word{i}" for i in random.integers(0, 3000, size)) for size in sizes]


def test_widely_copied_item_is_found(spark):
    """The leak itself makes all words of the item frequent."""
    item, *texts = _random_texts(5, 30, *[60] * 1200)
    texts = [f"{text} {item}" if i % 3 == 0 else text for i, text in enumerate(texts)]
    assert _leaks(spark, texts, [item]) == [(i, 0) for i in range(0, 1200, 3)]


def test_long_item_is_found(spark):
    item, other, *texts = _random_texts(6, 400, 90, *[300] * 60)
    texts[7] = f"{texts[7]} {item} {texts[8]}"
    texts[9] = f"{other} {texts[9]}"
    assert _leaks(spark, texts, [item, other]) == [(7, 0), (9, 1)]


def test_leak_beside_a_closer_passage_is_found(spark):
    """Two reversed copies are closer to the item than the passage that holds it, but not in order."""
    item, *texts = _random_texts(7, 20, *[200] * 60)
    mirrored = " ".join(item.split()[::-1])
    texts[3] = f"{mirrored} {mirrored} {texts[3]} {item} {texts[4]}"
    texts[5] = f"{mirrored} {mirrored} {texts[5]}"
    assert _leaks(spark, texts, [item]) == [(3, 0)]


def test_personal_data_by_kind(docs, empty, spark):
    """Addresses, numbers and keys are made up for the test."""
    text = "é a@b.co or 10.0.0.1, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 555-1234 GB82 WEST 1234 5698 7654 32 password=0a1b2c3d4e5f6a7b8c"
    frame = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(frame)
    spans = found.where("doc_id = 1").first()["spans"]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [
        ("email", "a@b.co"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-1234"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("key", "0a1b2c3d4e5f6a7b8c")]
    masked = found.select("doc_id", personal_data.mask(F.col("text"), F.col("spans")).alias("m")).orderBy("doc_id").collect()
    assert masked[0]["m"] == "é [email] or [ip], [card], 4111 1111 1111 1112, [phone] [iban] password=[key]" and masked[1]["m"] is None
    assert personal_data.find_personal_data(docs).count() == len(TEXTS) + 1 and personal_data.find_personal_data(empty).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    """The account numbers are made up for the test."""
    numbers = ["ES91 2100 0418 4502 0005 1332", "SE4550000000058398257466", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "AT61 1904 3002 3457 3201"]
    text = "{} BIC {} 12 {} {} EUR, {} SWIFT".format(*numbers)
    spans = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()["spans"]
    assert [text[s["start"]:s["end"]] for s in spans if s["kind"] == "iban"] == numbers


def test_case_does_not_count_in_any_script(spark):
    item, *texts = _random_texts(9, 20, *[100] * 20)
    item = item.replace("word", "é")
    texts[4] += " " + item.upper()
    assert _leaks(spark, texts, [item]) == [(4, 0)]


def test_short_items_do_not_match_by_chance(spark, monkeypatch):
    """Made-up texts whose words are as unevenly frequent as in real ones."""
    monkeypatch.setattr(decontamination, "FAN_IN", 2)  # sums take several steps
    random = np.random.default_rng(5)
    share = 1 / (np.arange(20_000) + 2.7)
    texts = [random.choice(20_000, 300, p=share / share.sum()).tolist() for _ in range(1500)]
    items = [random.choice(20_000, (8, 12, 20, 30)[i % 4], p=share / share.sum()).tolist() for i in range(200)]
    for i, item in enumerate(items):
        texts[7 * i][i:i] = item
    found = set(_leaks(spark, *([" ".join(f"w{w}" for w in x) for x in both] for both in (texts, items))))
    planted = {(7 * i, i) for i in range(200)}
    assert len(found & planted) >= 190 and len(found - planted) <= 2


def test_close_common_words_equal_all_stretches():
    random = np.random.default_rng(6)
    for _ in range(200):
        text, item = random.integers(0, 6, random.integers(0, 25)), random.integers(0, 6, random.integers(1, 8))
        reach = len(item) + 2
        best = max((decontamination.common_words(text[at:at + reach], item) for at in range(len(text))), default=0)
        assert decontamination.close_common_words(text, item, reach) == best


def _base_spans(text):
    """The four base kinds by plain regular expressions and checks."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda d, m: 12 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda d, m: 9 <= len(d) <= 15)]
    found = [(m.start(), place, m.end(), kind) for place, (kind, pattern, good) in enumerate(rules)
             for m in re.finditer(pattern, text) if good(re.sub("[^0-9]", "", m[0]), m[0])]
    return sorted(found)


def test_base_kinds_equal_plain_rules(spark):
    """Texts are random mixtures of made-up pieces; the last ones hold more matches than a group."""
    random = np.random.default_rng(8)
    pieces_ = ["a@b.co", "x.y@", "@c.d", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-1234",
               "+49 30 1234", " ", " ", "-", ".", "é", "😀", "7", "word", "\n"]
    texts = ["".join(random.choice(pieces_, n)) for n in [*random.integers(0, 30, 600), 3000, 9000]]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), kinds=personal_data.BASE_KINDS)
    masked = found.withColumn("masked", personal_data.mask(F.col("text"), F.col("spans")))
    for row in masked.collect():
        text = texts[row["doc_id"]]
        expected = _base_spans(text)
        assert [(s["start"], s["place"], s["end"], s["kind"]) for s in row["spans"]] == expected
        parts, at = [], 0
        for start, _, end, kind in expected:
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        assert row["masked"] == "".join(parts) + text[at:]


def test_languages_are_told_apart(spark, docs, empty):
    samples = {"aa": "the quick brown fox jumps over the lazy dog and runs away ", "bb": "le renard brun saute par dessus le chien paresseux et part "}
    rows = [(i, k, v * (1 + i % 3)) for i in range(20) for k, v in samples.items()] + [(90, None, "nothing"), (91, "aa", None)]
    filters = language.learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    texts = spark.createDataFrame([(1, "the lazy fox"), (2, "le chien brun"), (3, "123 !"), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["language"] for r in language.identify_languages(texts, filters).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    assert language.identify_languages(docs, filters).count() == len(TEXTS) + 1
    untaught = language.learn_languages(texts.withColumn("lang", F.lit(None).cast("string")))
    assert {r["language"] for r in language.identify_languages(texts, untaught).collect()} == {"und"}


def test_more_languages_than_a_bitmask_holds(spark):
    """Made-up languages, each with words of its own."""
    random = np.random.default_rng(4)
    rows = [(i, f"l{i:02}", " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(30))) for i in range(67)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert {r["doc_id"]: r["language"] for r in found} == {i: name for i, name, _ in rows}


def test_viterbi_finds_the_best_path():
    random = np.random.default_rng(1)
    scores, moves, offsets = random.normal(size=(9, 2)), random.normal(size=(2, 2)), np.array([0, 4, 4, 9])
    found = line_labels.best_labels(scores, offsets, moves)
    for a, b in zip(offsets[:-1], offsets[1:]):
        paths = [[int(x) for x in np.binary_repr(k, b - a)] for k in range(1 << (b - a))] if b > a else []
        value = lambda p: sum(scores[a + i, l] for i, l in enumerate(p)) + sum(moves[x, y] for x, y in zip(p, p[1:]))
        if paths:
            assert found[a:b].tolist() == max(paths, key=value)


def _labelled(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("documents", "labels"))
    return docs, labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")


def test_rules_keep_good_documents(spark, data_root, docs):
    texts, known, held_out = _labelled(spark, data_root)
    field = line_labels.learn_line_field(texts, known)
    found = line_labels.apply_quality_rules(texts, field).join(held_out, "doc_id").where("not base_failed")
    assert found.where("kept = (quality = 1)").count() >= 0.97 * found.count()
    assert line_labels.apply_quality_rules(docs, field).where("kept").count() <= len(TEXTS)


def test_scores_follow_held_out_labels(spark, data_root, docs):
    texts, known, held_out = _labelled(spark, data_root)
    ranking = quality_rank.learn_ranking(texts, known)
    found = quality_rank.score_quality(texts, ranking).join(held_out, "doc_id")
    assert found.where(f"(score >= {quality_rank.THRESHOLD}) = (quality = 1)").count() >= 0.97 * found.count()
    scores = [r["score"] for r in quality_rank.score_quality(docs, ranking).collect()]
    assert len(scores) == len(TEXTS) + 1 and all(0 <= s <= 1 for s in scores)


def test_pipeline_stages_take_effect(spark, data_root):
    import corpus_pipeline

    root = os.path.join(data_root, "sf0.001")
    out = corpus_pipeline.run(spark, root)
    total = spark.read.parquet(f"{root}/documents.parquet").count()
    assert 0.5 * total < out.count() < total
    assert out.where("decoded rlike '[a-z]@[a-z0-9]+[.]example'").count() == 0


def test_closing_stops_after_any_letter(spark):
    """A stop may belong to a mark that lower-casing or normalising a letter leaves behind."""
    library = Tokenizer.from_str(token_files.tokenizer_file(token_files.TOKENIZER).decode())
    letters = [chr(c) for c in range(0x20, 0x3000) if chr(c).isalpha()]
    words = token_files.tokenizer(token_files.tokenizer_file(token_files.TOKENIZER))
    texts = [" ".join(f"ab{x}{stop} {x}{stop}" for x in letters[i:i + 100]) for i in range(0, len(letters), 100) for stop in ".,"]
    ids, offsets = words.encode(pa.array(texts), 2)
    for text, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("lines", [20, 70, 500])
def test_line_labels_learn_from_documents_of_any_length(spark, lines):
    """Made-up documents: good ones are prose, bad ones menus in capitals."""
    rng = np.random.default_rng(1)
    good = "\n".join(" ".join(f"word{chr(97 + n % 26)}{n}" for n in rng.integers(0, 5000, 12)) for _ in range(lines))
    bad = "\n".join(" | ".join(f"MENU{n} $" for n in rng.integers(0, 5000, 3)) + " !!!" for _ in range(lines))
    docs = spark.createDataFrame([(i, bad if i % 2 else good) for i in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) quality")
    found = line_labels.apply_quality_rules(docs, line_labels.learn_line_field(docs, labels)).collect()
    assert all(r["kept"] == (r["doc_id"] % 2 == 0) and not r["base_failed"] for r in found)
