"""Line-first cleaning against a plain count of the same words, lines and windows."""

import re

from pyspark.sql import functions as F

from lookbook.llm.quality import judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


PROSE = "The river rose in the night and the town moved its boats to the upper bank before dawn."
MENU = "Home | News | Sport | Login"
TEXTS = [
    None, "", " \n\t", "few words only", PROSE, f"{PROSE}\n{PROSE}", f"{PROSE}\n{MENU}\n{PROSE} Then it fell.",
    "\n".join([MENU] * 3 + ["Privacy policy and more", "Contact", "About us", "a b c d e"]),
    "one two three four five six one two three four five six seven", "a a a a a a a a a a a a",
    "é ü 日本語 x\x0by\x0cz $$ ## ** <b> word1 word2 word3 word4",
    " ".join(f"w{i}" for i in range(3000)) + " end w1 w2 w3 w4 w5.",
]


def test_counts_equal_plain_python(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = judge_documents(docs.union(docs)).collect()
    assert len(got) == 2 * len(TEXTS)
    for row in got:
        assert tuple(row[c] for c in columns) == counts(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_menus_go_and_prose_stays(spark):
    texts = [f"{PROSE}\n{MENU}\nSome other long line that closes the page well.", "\n".join(f"item{i} | a{i} | b{i}" for i in range(9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prose, menus = judge_documents(docs).orderBy("doc_id").collect()
    assert prose.kept and prose.clean_text == texts[0].replace(MENU + "\n", "")
    assert not menus.kept and not menus.base_failed


# Made-up pages: a sentence and a menu in one script each. The last two leave out closing marks.
SCRIPTS = {
    "hi": ("नदी रात में ऊपर आ गई।", "मुखपृष्ठ समाचार खेल संपर्क"),
    "ar": ("هل وصل القارب قبل الفجر؟", "الرئيسية الأخبار الرياضة اتصل"),
    "ur": ("دریا رات کو چڑھ گیا۔", "صفحہ خبریں کھیل رابطہ"),
    "zh": ("河水在夜里上涨。", "首页 新闻 体育 联系我们"),
    "ja": ("川の水は夜のうちに増えて町の人々は舟を上の岸へ移した", "ホーム ニュース スポーツ"),
    "th": ("แม่น้ำสูงขึ้นในตอนกลางคืนและชาวเมืองย้ายเรือไปที่ฝั่งด้านบน", "หน้าแรก ข่าว กีฬา ติดต่อเรา"),
}


def test_sentences_of_every_script_stay_and_menus_go(spark):
    rows = [(lang, f"{menu}\n{sentence}\n{menu}") for lang, (sentence, menu) in SCRIPTS.items()]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {r.lang: r.clean_text for r in judge_documents(docs).collect()} == {lang: s for lang, (s, _) in SCRIPTS.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_documents(docs).where(F.col("kept")).count() == 0
