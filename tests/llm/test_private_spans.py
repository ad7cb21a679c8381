"""Personal data in texts against a plain search of the same patterns. All data is made up."""

import random
import re

from pyspark.sql import functions as F

from cardwatch.llm.private_terms import personal_data


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d) % 10 + d // 5 for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
}


def made_up_texts():
    draw = random.Random(9)

    def card():
        body = "".join(draw.choice("0123456789") for _ in range(draw.randint(15, 18)))
        whole = next(body + c for c in "0123456789" if luhn(body + c))
        return draw.choice([whole, " ".join(whole[i:i + 4] for i in range(0, len(whole), 4)), "-".join(whole)])

    parts = [card, lambda: f"a.b{draw.randint(0, 99)}@x-{draw.choice('yz')}.org", lambda: "@", lambda: "a@b", lambda: "é𝒳",
             lambda: ".".join(str(draw.randint(0, 300)) for _ in range(draw.randint(3, 6))), lambda: "word", lambda: "+",
             lambda: f"+{draw.randint(1, 99)} ({draw.randint(10, 999)}) {draw.randint(1000, 9999999)}",
             lambda: str(draw.randint(0, 10 ** draw.randint(1, 20)))]
    return ["".join(draw.choice(parts)() + draw.choice(["", " ", ".", "-", "\n"]) for _ in range(draw.randint(0, 12)))
            for _ in range(1500)]


def test_personal_data_matches_a_plain_search(spark):
    texts = made_up_texts()
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data(F.col("text")).alias("f"))
    kinds = dict.fromkeys(PLAIN, 0)
    for row in found.collect():
        expected = [(kind, m.start(), m.end(), m[0]) for kind, (pattern, valid) in PLAIN.items()
                    for m in re.finditer(pattern, row.text) if valid(m[0])]
        assert [tuple(x) for x in row.f] == expected, row.text
        for kind, *_ in expected:
            kinds[kind] += 1
    assert min(kinds.values()) > 100
