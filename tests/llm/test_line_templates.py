"""Recurring lines against parsing each line in plain Python."""

import re
from collections import defaultdict

from local_tables import data_root
from text_tables import table, words  # fixtures

from threadloom.llm.line_templates import documents_without_recurring_lines, drop_recurring_lines
from threadloom.llm.tables import read


def _templates(line):
    exact = tuple(re.findall(r"[^\x00-\x20]+", line.lower()))
    tokens = tuple("<*>" if re.search("[0-9]", t) else t for t in exact)
    if not tokens:
        return []
    size = max(len(tokens), len(re.findall("[\u3000-\udfff]", line)) // 3)
    need = 2 if size >= 8 else 5 if size >= 3 else 20
    if len(tokens) < 8:
        found = [tokens]
    else:
        found = [tuple("<*>" if i >= 3 and i % 2 == k else t for i, t in enumerate(tokens)) for k in range(2)]
    fixed = [sum(t != "<*>" for t in f) >= 0.4 * len(f) for f in found]
    return [(need, f + (k,) * (len(found) - 1) if enough else exact) for k, (f, enough) in enumerate(zip(found, fixed))]


def _cleaned(texts):
    having = defaultdict(list)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            for t in _templates(line):
                having[t].append(i)
    recurring = {t: min(ids) for t, ids in having.items() if len(set(ids)) > 1 and len(ids) >= t[0]}
    goes = lambda i, line, tiny: any(recurring.get(t, i) != i and (t[0] == 20) == tiny for t in _templates(line))
    left = _without_passages({
        i: text and "\n".join(x for x in text.split("\n") if not goes(i, x, False)) for i, text in texts.items()
    })
    return {i: text and "\n".join(x for x in text.split("\n") if not goes(i, x, True)) for i, text in left.items()}


def _without_passages(texts):
    first, words = {}, {i: list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")) for i, text in texts.items()}
    runs = {i: [tuple(w[0].lower() for w in found[k : k + 51]) for k in range(len(found) - 50)] for i, found in words.items()}
    for i in sorted(texts):
        for run in runs[i]:
            first.setdefault(run, i)
    out = dict(texts)
    for i, text in texts.items():
        gone = set()
        for k, run in enumerate(runs[i]):
            if first[run] < i:
                last, after = words[i][k + 50].end(), words[i][k + 51].start() if k + 51 < len(words[i]) else len(text)
                marks = re.compile(r"[^\x00-\x20]* ?").match(text, last).end()
                gone.update(range(words[i][k].start(), marks if marks <= after else last))
        if gone:
            out[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    return out


def test_documents(spark, sf_dir):
    texts = {r.doc_id: r.text for r in read(spark, sf_dir, "documents").collect()}
    rows = documents_without_recurring_lines(spark, sf_dir).collect()
    want = _cleaned(texts)
    assert {r.doc_id: r.text for r in rows} == want and len(rows) == len(texts)
    assert all((r.dropped_lines > 0) == (want[r.doc_id] != texts[r.doc_id]) for r in rows)


def test_variable_fields(table, words):
    # Made-up notices that differ in a number, in one word, and in their leading word.
    notice = "Posted on the {} by {} in the general forum of this site"
    texts = {i: f"{words(i, 20)}\n{notice.format(f'{i}.5.', 'anna')}\n\nPage {i} of 9\nThe end" for i in range(6)}
    texts |= {10: notice.format("1.1.", "bert") + "\n", 11: notice.format("1.1.", "carl").replace("Posted", "Put"), 12: None, 13: "",
              14: "\n\n", 15: "a b c\n" * 9, 16: words(50, 39_996), 17: words(50, 39_996)}
    docs = table([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, lines int")
    cleaned = drop_recurring_lines(docs)
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and found == _cleaned(texts)
    assert found[0] == texts[0] and found[3] == words(3, 20) + "\n\nThe end"
    assert found[10] == "" and found[11] == texts[11] and found[15] == texts[15] and found[17] == ""
    assert drop_recurring_lines(docs.where("doc_id > 99")).count() == 0


def test_rows_of_figures_are_compared_as_they_are(table):
    rows = [" ".join(str(i * 31 + k) for k in range(9)) for i in range(4)]
    texts = {i: f"{row}\nNorth {row}" for i, row in enumerate(rows)} | {9: rows[0]}
    docs = table(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert found == _cleaned(texts) == texts | {9: ""}


def test_passages_inside_differing_lines(table, words):
    passage = words(1, 51, per_line=99)
    texts = {i: f"{words(10 + i, 9 + i)} {passage}. {words(20 + i, 30)}" for i in range(3)}
    # The same words with other line breaks, in capitals, and one word too few.
    texts |= {3: "É " + passage.replace(" ", "\n", 9) + " end", 4: f"İ {passage.upper()}", 5: "so " + passage.rsplit(" ", 1)[0] + " ends"}
    docs = table(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert found == _cleaned(texts)
    assert found[0] == texts[0] and found[1] == f"{words(11, 10)} {words(21, 30)}" and found[5] == texts[5]
    assert found[3] == "É end" and found[4] == "İ "


def test_odd_table(spark):
    docs = read(spark, f"{data_root()}/odd", "documents")
    assert documents_without_recurring_lines(spark, f"{data_root()}/odd").count() == docs.count()


def test_short_lines_and_scripts_without_spaces(table):
    # Made-up texts: a menu word in thirty documents, another in five, a Japanese notice in two.
    notice = "この記事は会員の方だけがご覧になれますのでログインしてください"
    texts = [f"own words of number {'abcdefghijklmnopqrstuvwxyzäöüß'[i]}\nShare." + ("\nRare." if i < 5 else "") + (f"\n{notice}" if i < 2 else "") for i in range(30)]
    docs = table([(i or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert "Share." in left[None] and notice in left[None]
    assert not any("Share." in t or notice in t for i, t in left.items() if i)
    assert sum("Rare." in t for t in left.values()) == 5
