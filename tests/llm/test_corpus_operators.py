"""Corpus operators against brute-force versions over small made-up texts."""

from __future__ import annotations

import collections
import datetime
import gzip
import hashlib
import json
import os
import random
import re
import struct
import time
import zlib

import numpy as np
import pytest

from vigilo.llm import (decontamination, near_duplicates, packing, personal_data, quality_model, quality_rules,
                        repeated_passages, toxicity, url_filter, web_archive)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda row: [(value is None, str(value)) for value in row])


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages, repeats, blanks and nulls."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(chance.choices(words, k=chance.choice([3, 12, 60, 200]))) for _ in range(40)]
    near = [prose[0] + " tail"] + [re.sub(r"(\S+ )", "", text, count=2) for text in prose[:20]]
    shared = [f"{a}\n{prose[5]} {b}" for a, b in zip(prose[6:12], prose[12:18], strict=True)]
    odd = [None, "", " \n\t ", "One", "ONE", "a" * 700, "ab" * 150, "Ha ha " * 40, "x | y | " * 30, prose[3].upper()]
    return list(enumerate([*prose, *near, *shared, *odd, prose[1], prose[1]])) + [(None, prose[2]), (3, prose[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(doc_id, text, "en", "made up", len(text or ""), 7) for doc_id, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, statistics int")


def test_quality_statistics(docs, texts):
    def counts(text):
        words, lines = SPACED.findall(text), [line for line in text.split("\n") if SPACED.search(line)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))

    report = quality_rules.quality_report(docs).collect()
    assert ordered(row[:6] for row in report) == ordered((doc_id, *counts(text or "")) for doc_id, text in texts)
    kept = quality_rules.keep_clean_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(row.kept for row in report)


def test_contamination(spark, docs, texts):
    items = [(1, texts[5][1]), (2, " ".join((texts[7][1] or "").split()[:5])), (3, None), (4, "..."), (5, texts[5][1]), (6, "ha HA")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = PLAIN.findall(lower(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    expected = []
    for doc_id, text in texts:
        words, hit, found = PLAIN.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert ordered(decontamination.contamination_report(docs, benchmark).collect()) == ordered(expected)
    assert decontamination.drop_contaminated(docs, benchmark).count() == sum(not row[5] for row in expected)
    assert not decontamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count()


def test_personal_data_matches_plain_patterns():
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15)}
    chance = random.Random(3)
    # Made-up strings, dense in the characters that delimit personal data.
    for _ in range(20000):
        text = "".join(chance.choices("0123456789...--  +@@aZ%_()é:/", k=chance.randint(0, 45)))
        expected = [(kind, *m.span()) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, text) if valid(m[0])]
        assert [span for span in personal_data.spans_in(text) if span[0] in checks] == expected, text


def test_long_runs_of_zeros_are_an_address_part():
    # Made-up numbers with more digits than Python turns into a number.
    zeros = "0" * 5000
    assert personal_data.spans_in(f"{zeros}.1.1.1") == [("ip", 0, 5006)]
    assert personal_data.spans_in(f"{zeros}256.1.1.1 {'9' * 5000}.1.1.1") == []


def test_personal_data_is_masked(spark):
    # The address, the card number and the token are made up for this test.
    rows = [(1, "to a.b@example.com or 4111 1111 1111 1111.", 1), (2, 'token = "0123456789abcdef"', 1), (3, None, 1)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_chars int")).collect()
    assert [row.text for row in masked] == ["to <EMAIL> or <CARD>.", 'token = "<ACCOUNT>"', None]
    assert masked[0].n_chars == len(masked[0].text)


@pytest.mark.parametrize(("text", "value"), [
    # All numbers and secrets are made up for this test or are published examples.
    ("IBAN: DE89 3704 0044 0532 0130 00 at the bank", "DE89 3704 0044 0532 0130 00"),
    ("Iban GB29 NWBK 6016 1331 9268 19, please", "GB29 NWBK 6016 1331 9268 19"),
    ("iban=DE89370400440532013000", "DE89370400440532013000"),
    ("account: 12-3456-7890123-00.", "12-3456-7890123-00"),
    ("Account number: 1234 5678 90 is closed", "1234 5678 90"),
    ("ssn: 078-05-1120", "078-05-1120"),
    ('password = "p@ss, w0rd! (new)"', "p@ss, w0rd! (new)"),
    ("'secret': 'it\\'s $afe'", "it\\'s $afe"),
    ("password: sword!fish.", "sword!fish"),
    ("http://a.example/?token=abcd1234&page=2", "abcd1234"),
    ("password = form.password", None),
    ("The secret: never stop. Account: none. IBAN is a code", None),
])
def test_identifier_values_are_found_whole(text, value):
    assert [text[start:end] for kind, start, end in personal_data.spans_in(text) if kind == "account"] == [value] * bool(value)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"),
                                   ("org", "/fr/", "block")], "host string, path string, verdict string")
    urls = ["http://Example.NET/en/x?q", "http://a.example.net/de", "http://net", "http://anet/", "x://b.org/fr/#/", None, "no", "a://b://c.net/"]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [(r.rule, r.verdict) for r in judged.orderBy("page_id").collect()] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), ("org/fr/", "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_filter.judge_urls(judged.selectExpr("page_id", "host AS url"), rules.limit(0)).where("verdict = 'allow'").count() == 8


def test_listed_addresses_are_blocked_in_any_spelling(spark):
    rules = spark.createDataFrame([("good.example", "/", "allow")], "host string, path string, verdict string")
    same = ["http://a.example/x", "https://me@A.example:443/x/", "http://a.example.:80/x#top", "http://a.example/x?"]
    other = ["http://a.example/x?q", "http://a.example/", "http://a.example:8080/x", "http://b.a.example/x", "http://good.example/x", "a.example/x", None]
    pages = spark.createDataFrame(list(enumerate(same + other + same[:1])), "page_id long, url string")
    many = [(f"http://h{i}.example/{i}",) for i in range(2000)]
    for url in same:
        listed = spark.createDataFrame([*many, (url,), (url,), ("http://good.example/x",), (None,), ("no address",)], "url string")
        blocked = url_filter.judge_urls(pages, rules, listed).where("verdict = 'block'").collect()
        assert sorted(row.page_id for row in blocked) == [0, 1, 2, 3, 11]
    assert url_filter.listed_urls(listed, listed).count() == 2003
    assert url_filter.judge_urls(pages, rules, listed.limit(0)).where("verdict = 'allow'").count() == 12
    assert url_filter.judge_urls(pages.limit(0), rules, listed).count() == 0


def test_quality_scores_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_model.quality_scores(docs.limit(0), none).count() == 0
    assert quality_model.quality_scores(docs, none).where("score = 0.5").count() == docs.count()


def test_near_duplicate_groups(docs, texts):
    sets = []
    for _, text in texts:
        words = SPACED.findall(lower(text))
        sets.append(set(zip(words, words[1:], strict=False)) or {tuple(words)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None) for g in set(group)}
    found = near_duplicates.near_duplicates(docs, words_each=2).collect()
    assert ordered(row[:3] for row in found) == ordered((texts[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(texts)))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    # Made-up texts: unrelated ones under one id or none, near copies, a repeated row and blanks.
    prose = [" ".join(f"{word}{n}" for n in range(40)) for word in "abcdef"]
    rows = [(1, prose[0]), (1, prose[1]), (None, prose[2]), (None, prose[3]), (5, prose[4]), (4, prose[4] + " end"), (None, prose[4]),
            (7, prose[5]), (7, prose[5]), (8, ""), (8, None), (9, " ")]
    docs = spark.createDataFrame([(*row, "kept as it is") for row in rows], "doc_id int, text string, node string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert ordered(row[:2] for row in kept.collect()) == ordered([*rows[:4], rows[5], rows[7], *rows[9:]])


def test_large_groups_are_linked_across_blocks(spark, monkeypatch):
    # Made-up near copies: each differs from the next by a few words, so that only the chain connects them.
    words = [f"w{n}" for n in range(700)]
    rows = [(n, " ".join(words[2 * n:2 * n + 60])) for n in range(300)] + [(1000 + n, " ".join(words[:60]) + f" x{n}") for n in range(200)]
    monkeypatch.setattr(near_duplicates, "PART_NODES", 40)
    monkeypatch.setattr(near_duplicates, "LIST_PART", 20)
    monkeypatch.setattr(near_duplicates, "BUNDLE_ROWS", 100)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words_each=2).collect()
    assert {row.component_id for row in found} == {0}


def test_repeated_passages(docs, texts):
    data = [(text or "").encode() for _, text in texts]
    seen = collections.Counter(text[i:i + 200] for text in data for i in range(len(text) - 199))
    expected = []
    for (doc_id, _), text in zip(texts, data, strict=True):
        removed = {i + k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(200)}
        kept = bytes(byte for i, byte in enumerate(text) if i not in removed)
        expected.append((doc_id, len(text), len(removed), sum(i - 1 not in removed for i in removed), hashlib.sha256(kept).hexdigest()))
    assert ordered(row[:5] for row in repeated_passages.remove_repeated_passages(docs).collect()) == ordered(expected)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the public vocabulary files")
def test_packed_sequences(docs, texts):
    from tokenizers import Tokenizer

    tokenizer, capacity = Tokenizer.from_file(VOCABULARY), 256
    rows = packing.pack_documents(docs, VOCABULARY, capacity).collect()
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            expected.append((doc_id, piece, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert ordered(row[:5] for row in rows) == ordered(expected)
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        assert [at for at, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    assert len(sequences) <= -(-sum(row.length for row in rows) // capacity) + 1


def test_classifiers_learn_from_other_documents(spark):
    chance = random.Random(11)
    words = ["".join(chance.choices("abcdefgh", k=4)) for _ in range(200)]
    rows, labels = [], []
    for doc_id in range(1200):
        toxic, good = doc_id % 3 == 0, doc_id % 2 == 0
        text = chance.choices(words, k=40)
        if toxic:
            text[chance.randrange(40)] = "rudeword"
        rows.append((doc_id, " ".join(text) if good else " ".join(f"{word}$$" for word in text)))
        labels.append((doc_id, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, label in ((toxicity.toxicity_scores, "toxic"), (quality_model.quality_scores, "quality")):
        result = scores(docs, table)
        assert result.count() == 1202 and result.where("score between 0 and 1").count() == 1202
        tested = result.where("held_out").join(table, "doc_id")
        assert tested.where(f"predicted = {label}").count() > 0.95 * tested.count()


def test_continuation_counts_have_no_ceiling(spark):
    texts = [*(f"w{i} common w{i}" for i in range(3000)), "w1 common", "w1 rare w1 rare", None]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(3)
    words = np.sort(np.concatenate([toxicity.word_ids("common"), toxicity.word_ids("rare")]))
    seen, total = toxicity.continuation_counts(docs, np.append(words, np.iinfo(words.dtype).max))
    before = {tuple(pair) for text in texts if text for pair in zip(text.split(), text.split()[1:], strict=False)}
    assert sorted(seen) == [0, 1, 3000]
    assert total == len(before)


def test_archive_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title><script>x()</script></head><body><p>One <b>two</b></p><a href='/c'>three</a></body></html>"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    records = {(r.page_id, r.record_type): r for r in web_archive.derive_records(pages).collect()}
    assert len(records) == 4
    text, metadata = records[1, "conversion"], records[1, "metadata"]
    assert text.content == "A & B\nOne two\nthree"
    assert text.refers_to == metadata.refers_to == text.headers["WARC-Refers-To"]
    assert json.loads(metadata.content)["page"] == {"title": "A & B", "metas": [], "links": [{"path": "a", "url": "/c"}]}


def records_in(data):
    """(headers, content) of each record of an archive file, found by its stated length."""
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.0" and rest[size:size + 4] == b"\r\n\r\n"
        yield headers, rest[:size].decode()
        data = rest[size + 4:]


def test_archive_files_read_back(spark, tmp_path):
    # Made-up pages: blank lines inside the text, a null page, a repeated row.
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>ü\r\n\r\nb</p>", {"ETag": "x: y", "Age": None}), (2, "http://b.example/", None, None),
                                   (2, "http://b.example/", None, None), (3, "", "c", {"WARC-Date": "2023-01-02T03:04:05Z"}), (None, None, "", {})],
                                  "page_id long, url string, html string, source_headers map<string,string>").repartition(3)
    records = web_archive.derive_records(pages, datetime.datetime(2024, 5, 6, 7, 8, 9))
    web_archive.write_archives(records, str(tmp_path / "archive"))
    read = [record for path in (tmp_path / "archive").glob("*.gz") for record in records_in(gzip.decompress(path.read_bytes()))]
    assert ordered((sorted(headers.items()), content) for headers, content in read) == ordered(
        (sorted(row.headers.items()), row.content) for row in records.collect())
    assert sorted(headers["WARC-Date"] for headers, _ in read) == ["2023-01-02T03:04:05Z"] * 2 + ["2024-05-06T07:08:09Z"] * 8
    assert [headers["Source-ETag"] for headers, _ in read if headers["WARC-Target-URI"] == "http://a.example/"] == ["x: y"] * 2
    web_archive.write_archives(records.limit(0), str(tmp_path / "empty"))
    assert not any(gzip.decompress(path.read_bytes()) for path in (tmp_path / "empty").glob("*.gz"))


def test_unclosed_tags_take_linear_time():
    began = time.process_time()
    assert web_archive.page_metadata("<title>" * 100_000)["title"] is None
    assert web_archive.plain_text("<p>a</p>" + "<p " * 100_000) == "a\n" + " ".join(["<p"] * 100_000)
    assert time.process_time() - began < 5
