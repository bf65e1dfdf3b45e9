"""The text operators against plain versions of the same rules, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from recspark.llm import archives, decontamination, packing, packing_plan, pii, quality, repeats, simhash, token_counts, token_files
from recspark.llm.packed_words import pack, unpack
from recspark.llm.tokens import UnitEncoder, default_tokenizer, unit_encoder
from recspark.llm.transcripts import fit_roles, format_transcripts

PROSE = "The quick brown fox jumps over the lazy dog while nine wise owls watch from an old oak tree near the river. "
# Null, empty, blank, repeated, accented, special and long texts. All made up for the tests.
ODD = [None, "", " \n\t ", "a", PROSE * 3, PROSE * 3, "Été  à\n\nParis <|endoftext|> it's 3.14!", "x" * 3000, "\x1fnul ñandú 漢字 " * 40]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with null and repeated ids, and columns named like results."""
    rows = [(i if i else None, t, 1.5, "en") for i, t in enumerate(ODD)] + [(4, ODD[4], 1.5, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality double, lang string")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_encode_as_whole_texts(name):
    path = default_tokenizer(name)
    encoder, whole = UnitEncoder(path), Tokenizer.from_file(path)
    for text in filter(None, [*ODD, "a  b \n c\n\nd  ", " x", "ÿ² x²3 ΑΣ. ñ́", "don't,stop...now",
                              "One.\n\n<|endoftext|>Two", "a  <|endoftext|>  <|startoftext|>\n b<|endoftext|>"]):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_texts_encode_as_whole_texts(name):
    # Made-up texts of white space, marks and special strings.
    path = default_tokenizer(name)
    encoder, whole, rng = UnitEncoder(path), Tokenizer.from_file(path), random.Random(7)
    parts = [" ", "  ", "\n", "\t", "\r\n", "the", "été", "X", "7", ",", ".", "'s", "-", "<|endoftext|>", "<|startoftext|>", "<|end", "漢", "\x1f", "\u00a0"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("top", [1, 2, 300, 50_257, 2**31, 2**60])
def test_packed_words_round_trip(top):
    values = np.random.default_rng(top % 97).integers(0, top, 3000, dtype=np.uint64)
    for n in (0, 1, 59, 3000):
        assert (unpack(pack(values[:n]), n) == values[:n]).all()


def test_token_files_hold_every_id_in_order(spark, odd_docs, no_docs, scratch):
    path = default_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(odd_docs, f"{scratch}/ids", path, end_id=2)
    rows = token_files.summarize_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    texts = [(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in odd_docs.collect()]
    ids = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for _, t in sorted(texts)]
    assert [r.key for r in rows] == [None if k < 0 else k for k, _ in sorted(texts)]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    assert [r.start for r in rows] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    token_files.write_token_files(no_docs, f"{scratch}/none", path, end_id=2)
    assert token_files.summarize_token_files(spark, f"{scratch}/none").count() == 0


def test_reading_token_files_frees_the_encoder():
    unit_encoder(default_tokenizer("byte_bpe_50k.json"))
    assert not list(token_files._summaries(iter([])))
    assert unit_encoder.cache_info().currsize == 0


@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_token_counts_need_no_ids(odd_docs, no_docs, frequent):
    path = default_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    assert Counter(map(tuple, token_counts.token_counts(odd_docs, path, frequent=frequent).collect())) == want
    assert token_counts.token_counts(no_docs, path).count() == 0


def test_trie_finds_every_close_pair():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 100, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64)) for _ in range(8)]))
    links = simhash.trie_links(prints, np.zeros(len(prints), int), 3)
    want = {(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 3}
    assert {(max(x), min(x)) for x in links.tolist()} == want


def test_simhash_groups_join_close_texts_only(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE", 3)  # so that subtrees are cut again
    words = [f"w{k}" for k in range(400)]
    edited = [*words[:200], "changed", *words[201:]]
    rows = [(1, " ".join(words)), (2, " ".join(edited).upper()), (3, " ".join(reversed(words))), (4, " ".join(words)), (5, None), (6, " ")]
    found = {r.doc_id: r.component_id for r in simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    close = {i: min(j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert found == close and found[4] == 1 and found[6] == 5 and found[3] == 3
    assert simhash.simhash_groups(odd_docs).count() == odd_docs.count()
    assert simhash.simhash_groups(no_docs).count() == 0


@pytest.mark.parametrize("capacity", [10, 100, 2048])
def test_plans_place_each_piece_once_and_waste_little(capacity):
    random.seed(capacity)
    counts = Counter(min(capacity, max(1, int(random.lognormvariate(0, 1) * capacity / 3))) for _ in range(2000))
    places = {}
    for run in packing_plan.plan_sequences(counts, capacity):
        for k in range(run.n):
            places[run.length, run.first + k] = (run.sequence + k // run.per, run.offset + k % run.per * run.length)
    assert Counter(length for length, _ in places) == counts
    ends = Counter()
    for (sequence, offset), length in sorted((at, length) for (length, _), at in places.items()):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values()) <= capacity
    assert len(ends) <= 1.02 * sum(length * n for length, n in counts.items()) / capacity + 1


def test_packed_documents_are_whole(odd_docs, no_docs):
    packed = packing.pack_documents(odd_docs, default_tokenizer("word_bpe_49k.json"), capacity=64).collect()
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and sum(r.piece == 0 for r in packed) == odd_docs.count()
    assert packing.pack_documents(no_docs, default_tokenizer("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize(("keep_first", "at_once"), [(False, 2000), (False, 1), (True, 2000), (True, 1)])
def test_repeated_strings_go(spark, monkeypatch, keep_first, at_once):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", at_once)
    random.seed(7)
    parts = ["".join(random.choices("abcdé", k=random.randint(5, 60))) for _ in range(8)]
    texts = [None, "", "aaaa" * 20, *("".join(random.choices(parts, k=6)) for _ in range(20))]
    length, seen, data = 20, Counter(), [(t or "").encode() for t in texts]
    for d in data:
        seen.update(d[k : k + length] for k in range(len(d) - length + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.repeats for r in repeats.remove_repeats(docs, length=length, keep_first=keep_first).collect()}
    before = set()
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            string = d[k : k + length]
            if string in before if keep_first else seen[string] > 1:
                gone[k : k + length] = True
            before.add(string)
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans) == (gone.sum(), len(repeats.runs_of(gone)))


def test_benchmark_items_are_found_after_edits(spark, odd_docs, no_docs):
    item = "which of these seven rivers crosses the great northern plain before it meets the cold inland sea"
    edited = item.replace("great", "wide").replace("cold ", "").upper()
    rows = [(1, f"{PROSE} {item} {PROSE}"), (2, f"{PROSE} {edited}! {PROSE}"), (3, PROSE * 2), (4, None), (5, " ".join(sorted(item.split())))]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id int, text string")
    leaks = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id int, text string"), benchmark).collect()
    assert {r.doc_id: [x["item"] for x in r.leaks] for r in leaks} == {1: [7], 2: [7], 3: [], 4: [], 5: []}
    assert decontamination.benchmark_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.benchmark_leaks(no_docs, benchmark.where("false")).count() == 0


@pytest.mark.parametrize("verbatim_elsewhere", [False, True])
def test_benchmark_items_are_found_with_every_fifth_word_changed(spark, verbatim_elsewhere):
    # A made-up item and its copy; no four n-grams in a row are whole in the copy.
    words = [f"word{k}" for k in range(40)]
    edited = [f"other{k}" if k % 5 == 4 else w for k, w in enumerate(words)]
    rows = [(1, f"{PROSE} {' '.join(edited)} {PROSE}"), (2, PROSE)] + [(3, " ".join(words))] * verbatim_elsewhere
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id int, text string")
    leaks = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id int, text string"), benchmark).collect()
    assert {r.doc_id for r in leaks if r.leaks} == ({1, 3} if verbatim_elsewhere else {1})


def test_seeds_start_an_alignment_wherever_one_scores_enough():
    # Made-up texts of few words, so that chance n-grams abound; items copied with changed and missing words.
    rng = random.Random(11)
    words = [f"w{k}" for k in range(12)]
    texts = [rng.choices(words, k=rng.randint(15, 40)) for _ in range(20)]
    items = decontamination.Items.read([(k, " ".join(text).encode()) for k, text in enumerate(texts)], 0.6)
    aligned = 0
    for _ in range(150):
        item = rng.randrange(20)
        edited = [w if rng.random() < 0.9 else rng.choice(["", "changed"]) for w in texts[item]]
        text = " ".join(["other"] * rng.randint(0, 50) + edited + ["other"] * rng.randint(0, 50)).encode()
        numbers = items.numbers(text)
        best = decontamination.align(items.words[item], numbers)[0] / len(texts[item])
        found = {k: score for k, score, _ in decontamination.find_items(items, text)}
        assert found.get(item) == (round(best, 4) if best >= 0.6 else None)
        aligned += item in found
    assert aligned > 100


@pytest.mark.parametrize("at_once", [10, 20_000])
def test_items_are_found_across_the_parts_of_a_long_text(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "TEXT_WORDS", at_once)
    item = " ".join(f"word{k}" for k in range(30))
    items = decontamination.Items.read([(7, item.encode())], 0.6)
    assert [x[0] for x in decontamination.find_items(items, f"{PROSE * 20} {item} {PROSE * 20}".encode())] == [7]


def test_personal_data_spans():
    # Made-up data; the numbers only satisfy their check digits.
    text = "Write a.b@mail.example.org or call +44 20 7946 0018. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Host 10.0.0.256, 10.0.0.25. IBAN GB82 WEST 1234 5698 7654 32."
    found = [(kind, text[a:b]) for kind, a, b, _ in pii.find_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0018"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert pii.mask(text).startswith("Write <email> or call <phone>. Card <card>, not 4111")
    assert pii.mask(None) is None and pii.find_spans("") == []


def test_account_numbers_need_fitting_check_digits():
    # Made-up sentences; the valid numbers are the examples that banks publish.
    found = lambda text: [text[a:b] for kind, a, b, _ in pii.find_spans(text) if kind == "iban"]
    assert found("Ref AB12 3456 7890 1234 on your account") == found("account GB82 WEST 1234 5698 7654 33") == []
    assert found("pay to ES91 2100 0418 4502 0005 1332 BIC CAIXESBB") == ["ES91 2100 0418 4502 0005 1332"]
    assert found("NO93 8601 1117 947 or BE68 5390 0754 7034 AB12") == ["NO93 8601 1117 947", "BE68 5390 0754 7034"]


def test_mail_addresses_as_the_plain_pattern_finds_them():
    random.seed(2)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(random.choices("a@._- ", k=14))
        assert pii.emails(text) == [m.span() for m in plain.finditer(text)]


def test_quality_keeps_prose_and_counts_signs(spark, odd_docs, no_docs):
    random.seed(4)
    words = PROSE.split()
    prose = [" ".join(random.choices(words, k=150)) for _ in range(30)]
    junk = " ".join(f"{w}$$#" for w in random.choices(["zq", "xv", "kk", "jj", "pf", "vv"], k=150))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, junk, "one two three"])], "doc_id int, text string, lang string")
    kept = {r.doc_id: r.quality.kept for r in quality.quality_rules(docs).collect()}
    assert kept == {i: i < 30 for i in range(32)}
    assert quality.repeated_words(list("abcdeXabcdeYYYYYY")) == 16 and quality.repeated_words([]) == 0
    rows = quality.quality_rules(odd_docs)
    assert rows.columns == odd_docs.columns and rows.where("not quality.kept").count() >= 4
    assert quality.quality_rules(no_docs).count() == 0


def test_quality_keeps_prose_of_small_languages(spark, monkeypatch):
    # Made-up languages, two of them with under 1 % of the documents: "b" has enough words for a reference, "c" has not.
    random.seed(6)
    monkeypatch.setattr(quality, "COMPARED_AT_ONCE", 500)  # so that texts are compared in several parts
    words = {"a": PROSE.split(), "b": [f"{x}{y}o" for x in "bdgklm" for y in "aeiu"], "c": [f"{x}{y}n" for x in "prstvz" for y in "aeiu"]}
    prose = [(lang, " ".join(random.choices(words[lang], k=150))) for lang, n in (("a", 2000), ("b", 15), ("c", 2)) for _ in range(n)]
    docs = spark.createDataFrame([*prose, ("b", prose[-1][1]), (None, prose[-1][1])], "lang string, text string")
    assert set(quality.language_references(docs)) == {"a", "b"}
    found = [(r.lang, r.quality.kept, r.quality.word_distance is None) for r in quality.quality_rules(docs).collect()]
    assert Counter(found) == {("a", True, False): 2000, ("b", True, False): 15, ("c", True, True): 2, ("b", False, False): 1, (None, False, False): 1}


def test_archives_convert_and_share_payloads(spark, scratch):
    # Two made-up archives, one of each version; the long page occurs three times and holds record ends.
    page = b"<p>\r\n\r\n" + b"same " * 300
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    v1, v2 = b"1 0 Made\nfields\n\n", b"2 0 Made\nfields\n\n"
    one = b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain %d\n" % len(v1) + v1
    two = b"filedesc://b.arc 0.0.0.0 19990101000000 text/plain %d\n" % len(v2) + v2
    for url, body in ((b"http://x/a b", http + page), (b"http://x/2", http + b"short"), (b"dns:x", b"1.2.3.4")):
        one += b"%s 192.0.2.1 19990203040506 text/html %d\n%s\n" % (url, len(body), body)
    two += b"http://x/4 192.0.2.1 19990203040506 text/html 200 - - 0 b.arc %d\n%s\n" % (len(http + page), http + page)
    rows = [("a", 1, one), ("b", 2, two), ("c", None, None)]
    records = archives.read_arc(spark.createDataFrame(rows, "archive string, sequence long, content binary"))
    archives.write_warc(records, f"{scratch}/warc")
    found = {r.url: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {u: r.record_type for u, r in found.items()} == {"http://x/a b": "revisit", "http://x/2": "response", "dns:x": "resource", "http://x/4": "response"}
    assert found["http://x/a b"].refers_to == found["http://x/4"].record_id
    assert {r.payload_digest for u, r in found.items() if u in ("http://x/a b", "http://x/4")} == {hashlib.sha1(page).hexdigest()}


def test_roles_are_recovered_from_unseen_transcripts(spark):
    # Made-up chats in two styles; some markers are missing.
    random.seed(9)

    def chat(k):
        user, bot = (("User: ", "Assistant: "), ("Q: ", "A: "))[k % 2]
        said = [((user, bot)[t % 2] if random.random() < 0.9 else "") + f"line {random.random()}" + "?" * (t % 2 == 0) for t in range(8)]
        return k, "\n\n".join(said), ["USER", "ASSISTANT"] * 4

    docs = spark.createDataFrame([chat(k) for k in range(60)], "id int, text string, roles array<string>")
    found = format_transcripts(docs.where("id >= 40"), fit_roles(docs.where("id < 40"))).collect()
    right = [t["role"] == ("user", "assistant")[k % 2] for r in found for k, t in enumerate(r.chat.turns)]
    assert sum(right) >= 0.95 * 8 * 20
    odd = spark.createDataFrame([(None,), ("",), ("\n \n",)], "text string")
    assert [r.chat.turns for r in format_transcripts(odd, fit_roles(docs)).collect()] == [[], [], []]


def test_only_speaker_markers_are_taken_out(spark):
    # Made-up chats with code, links, times and notes, in two styles.
    said = [
        "How do I read it?\n\nNote: I tried https://example.com/a\nat 10:30: no luck",
        "Like this:\n\ntry:\n    read()\nexcept: \n    pass\nelse:\n    done()\n\nhttps://example.com/b\n\nNote: it may fail.",
        "Thanks?",
        "Sure.\nWarning: mind the gap",
    ]
    styles = [("User: ", "Assistant: "), ("[10:31] Kim: ", "[10:31] Agent: ")]
    roles = [("USER" if t % 2 == 0 else "ASSISTANT", len([x for x in text.split("\n") if x.strip()])) for t, text in enumerate(said)]
    known = [r for role, n in roles for r in [role] + [role.lower()] * (n - 1)]
    rows = [("\n\n".join(style[t % 2] + text for t, text in enumerate(said)), known) for style in styles]
    docs = spark.createDataFrame(rows * 20, "text string, roles array<string>")
    for r in format_transcripts(docs, fit_roles(docs)).collect():
        assert [(t.role, t.text) for t in r.chat.turns] == [("user", said[0]), ("assistant", said[1]), ("user", said[2]), ("assistant", said[3])]
