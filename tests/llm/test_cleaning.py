import random
import re

from cinder.llm.line_templates import drop_recurring_lines, recurring_templates
from cinder.llm.sentence_spans import remove_repeated_sentences, sentences

from .samples import SCHEMA, odd_rows, prose, with_clashes


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_templates_with_changing_fields_go_and_content_stays(spark):
    rng = random.Random(4)
    docs = []
    for k in range(60):
        body = [prose(rng, 2) for _ in range(4)]
        if k < 30:  # a footer whose name and year change
            body.insert(k % 3, f"Printed by the town office of {prose(rng, 1).split()[0]} in the year {1900 + k} with care")
        docs.append((k, "\n".join(body), "a"))
    copied = "\n".join(prose(rng, 2) for _ in range(5))
    docs += [(1000 + k, copied, "b") for k in range(80)]  # a document copied many times is no boilerplate
    table = spark.createDataFrame(docs, SCHEMA)
    cleaned, before = texts_of(drop_recurring_lines(table)), {d: t for d, t, _ in docs}
    assert not any("town office" in t for t in cleaned.values())
    for doc_id, text in before.items():
        assert cleaned[doc_id] == "\n".join(line for line in text.split("\n") if "town office" not in line)
    templates = {r["template"] for r in recurring_templates(table).collect()}
    assert templates == {"Printed by the town office of <*> in the year <*> with care"}


def test_blocks_and_footers_of_copied_documents_go_and_edited_copies_stay(spark):
    rng = random.Random(5)
    block = ["All rights are reserved here.", "Read our terms of use.", "Write to the town office."]
    docs = ["\n".join([prose(rng, 3), prose(rng, 3), *block]) for _ in range(40)]
    docs += [docs[0] + " "] * 60  # one of them is copied more often than all others occur
    copied = [prose(rng, 2) for _ in range(12)]
    edited = ["\n".join([*copied[:k % 12], prose(rng, 2), *copied[k % 12 + 1:]]) for k in range(60)]
    table = spark.createDataFrame([(k, t, "a") for k, t in enumerate(docs + edited)], SCHEMA)
    cleaned = texts_of(drop_recurring_lines(table))
    assert all(cleaned[k] == "\n".join(t.split("\n")[:2]) for k, t in enumerate(docs))
    assert all(cleaned[k] == t for k, t in enumerate(edited, len(docs)))


def test_short_lines_and_lines_with_several_fields_are_templates(spark):
    rng = random.Random(9)
    names = [f"{a}{b}" for a in ("Ada", "Bor", "Cle", "Dun") for b in "abcdefghij"]
    docs = [(k, "\n".join([prose(rng, 3), f"Page {k} of 120", f"Last updated: 2021-03-{k} 12:{k}", "Privacy Policy",
                           f"Published by {names[k]} on 2020-01-{k} at 14:{k}", "版权所有", f"第{k}页", prose(rng, 3), "---"]), "a")
            for k in range(40)]
    cleaned = texts_of(drop_recurring_lines(spark.createDataFrame(docs, SCHEMA)))
    for doc_id, text, _ in docs:
        lines = text.split("\n")
        assert cleaned[doc_id].split("\n") == [lines[0], *lines[-2:]]


def test_programs_and_speech_keep_their_lines_while_footers_go(spark):
    rng = random.Random(10)
    docs = []
    for k in range(40):
        name = prose(rng, 1).split()[0].lower()
        docs.append("\n".join(["#include <stdio.h>", "int main(void)", "{", f'  puts("{name}");', "  return 0;", "}"]))
        docs.append("\n".join([prose(rng, 2), '"Yes."', prose(rng, 2), '"I do not know," she said.', "— Non.",
                               prose(rng, 1), f"Printed by the town office in {1900 + k}"]))
    cleaned = texts_of(drop_recurring_lines(spark.createDataFrame([(k, t, "a") for k, t in enumerate(docs)], SCHEMA)))
    for k, text in enumerate(docs):
        assert cleaned[k] == (text.rsplit("\n", 1)[0] if k % 2 else text)


def test_short_lines_must_recur_in_a_share_of_a_large_corpus(spark):
    rng = random.Random(11)
    docs = [(k, "\n".join([prose(rng, 1), *(["Indeed."] if k < 12 else []), *(["Read our terms of use"] if k < 24 else []),
                           prose(rng, 1)]), "a") for k in range(1500)]
    cleaned = texts_of(drop_recurring_lines(spark.createDataFrame(docs, SCHEMA)))
    assert sum("Indeed." in t for t in cleaned.values()) == 12  # one in a hundred would be fifteen
    assert not any("terms of use" in t for t in cleaned.values())


def templates_by_brute_force(texts, least=10):
    """Lines of templates whose only fields are numbers, counted text by text."""
    found = {}
    for text in set(texts):
        for line in text.split("\n"):
            template = " ".join("<*>" if any(c.isdigit() for c in t) else t for t in line.split(" "))
            found.setdefault(template, set()).add(text)
    needed = {t: max(least, len(texts) / 10 ** (1 + sum(any(map(str.isalpha, w)) for w in t.split(" ")))) for t in found}
    return {t for t in found if len(found[t]) >= needed[t] and any(map(str.isalpha, t))}


def test_number_templates_agree_with_a_count_text_by_text(spark):
    rng = random.Random(12)
    kinds = [f"{prose(rng, 1).split()[0]} {'%d '}{' '.join(prose(rng, 1).split()[:n])}" for n in range(1, 9)]
    docs = [(k, "\n".join([prose(rng, 2), *(kind % rng.randrange(999) for n, kind in enumerate(kinds) if
                                            rng.random() < n / 16), prose(rng, 3)]), "a") for k in range(60)]
    found = {r["template"] for r in recurring_templates(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == templates_by_brute_force([t for _, t, _ in docs]) and 2 < len(found) < 8


def test_boilerplate_cleaning_of_odd_rows(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    cleaned = drop_recurring_lines(docs)
    assert cleaned.drop("lines").exceptAll(docs).count() == 0 and cleaned.count() == docs.count()
    assert drop_recurring_lines(docs.limit(0)).count() == 0
    footer = [(k, f"{'x' * k} start\nAll rights are reserved.\n{'y' * k} end of it", "a") for k in range(1, 15)]
    footer += [(99, "All rights are reserved.", "a")]
    assert texts_of(drop_recurring_lines(spark.createDataFrame(footer, SCHEMA)))[99] == ""


def test_sentences_join_to_the_text():
    rng = random.Random(6)
    for text in (prose(rng, 6), "No mark " * 40, "a.b c? d!\n\n e  \n", "one", " lead. x", "x" * 500 + "\n" + "é. " * 9):
        pieces, sizes = sentences(text.encode())
        assert b"".join(pieces).decode() == text
        assert sizes.tolist() == [len(p.split()) for p in pieces] and max(sizes) <= 12


def by_brute_force(docs):
    """Every run of three sentences and sixteen words or more, of any length, in order; those seen before are cut."""
    seen, left = set(), {}
    for doc_id, text in sorted(docs):
        pieces = re.findall(r"\n|[^.\n]+(?:\.\s*|\n|$)", text)
        gone = set()
        for start in range(len(pieces)):
            runs = [" ".join("".join(pieces[start:end]).split()) for end in range(start + 3, len(pieces) + 1)]
            for end, run in enumerate(runs, start + 3):
                if run in seen and len(run.split()) >= 16:
                    gone.update(range(start, end))
            seen.update(runs)
        left[doc_id] = "".join(p for i, p in enumerate(pieces) if i not in gone)
    return left


def test_repeated_passages_are_cut_after_their_first_occurrence(spark):
    rng = random.Random(7)
    passages = [prose(rng, 7) for _ in range(4)]
    docs = []
    for k in range(60):
        parts = [prose(rng, 3), passages[k % 4] if k % 3 else prose(rng, 2), prose(rng, 2)]
        docs.append((k, ("\n" if k % 2 else " ").join(parts)))
    docs += [(100, docs[0][1]), (101, "Yes. No. Yes. No. Yes. No."), (102, "Yes. No. Yes. No. Yes. No.")]
    cleaned = texts_of(remove_repeated_sentences(spark.createDataFrame(docs, "doc_id bigint, text string")))
    assert cleaned == by_brute_force(docs)
    assert cleaned[100] == "" and cleaned[102] == docs[-1][1]
    for passage in passages:
        assert sum(passage[40:-40] in t for t in cleaned.values()) == 1


def test_copies_go_to_the_last_word_in_any_script(spark):
    rng = random.Random(13)

    def text_of(first, size, mark):
        return "".join("".join(chr(first + rng.randrange(size)) for _ in range(25)) + mark for _ in range(12))

    short_end = f"{' '.join('abcdefghijkl')}. {' '.join('mnopq')}. End. Now."
    texts = [text_of(0x4E00, 3000, "。"), text_of(0x0E01, 46, " "), short_end]
    others = [text_of(0x4E00, 3000, "。"), text_of(0x0E01, 46, " "), "One more. " + prose(rng, 3)]
    docs = [*enumerate(texts), *enumerate(texts, 10), *enumerate(others, 20),
            *((30 + k, f"{other}\n{text}") for k, (text, other) in enumerate(zip(texts, others)))]
    cleaned = texts_of(remove_repeated_sentences(spark.createDataFrame(docs, "doc_id bigint, text string")))
    assert [cleaned[k] for k in (0, 1, 2, 20, 21, 22)] == texts + others
    assert [cleaned[k].strip() for k in (10, 11, 12, 30, 31, 32)] == [""] * 6


def test_passage_removal_keeps_bytes_that_are_no_text(spark):
    docs = spark.sql("SELECT id AS doc_id, CAST(unhex('41FF2042E4') AS string) AS text FROM range(3)")
    cleaned = remove_repeated_sentences(docs)
    assert {bytes(r[0]) for r in cleaned.selectExpr("CAST(text AS binary)").collect()} == {bytes.fromhex("41FF2042E4")}


def test_passage_removal_of_odd_rows(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    cleaned = remove_repeated_sentences(docs)
    assert cleaned.columns == [*docs.columns, "cut"] and cleaned.count() == docs.count()
    changed = cleaned.drop("cut").exceptAll(docs).collect()
    assert [r["doc_id"] for r in changed] == [5]  # thirty thousand times the same word
    assert remove_repeated_sentences(docs.limit(0)).count() == 0


def test_long_stretches_are_parted_alike_after_an_edit():
    words = [w.strip(".,") for w in prose(random.Random(8), 60).lower().split()][:300]
    edited = [*words[:40], "inserted", *words[40:150], *words[151:]]
    parts, others = ([b" ".join(p.split()) for p in sentences(" ".join(w).encode())[0]] for w in (words, edited))
    kept = sum(len(p.split()) for p in set(parts) & set(others))
    assert kept > len(words) * 2 / 3
