"""The tokenizer, the vote parser and the transaction decoder against plain
Python models of their rules, on many random odd inputs."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from logtable.functions import parse_vote, tokenize
from logtable.plans import balances

ALPHABET = list("abcXYZ019_ ,.!'-\t\r") + ["é", "İ", "ß", "Ж", "中", "😀", ",,", "  "]


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 12))) for _ in range(n)]


def java_split_words(text: str) -> list[str]:
    """Lower-case, then split on runs of non-word characters, keeping a leading
    empty piece and dropping trailing empty ones, as Java's split does."""
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_matches_java_split(spark):
    texts = random_texts(11, 1500)
    got = spark.createDataFrame([(t,) for t in texts], "v string") \
        .select("v", tokenize(F.col("v")).alias("w")).collect()
    for row in got:
        assert row.w == java_split_words(row.v), row.v


def vote_model(value: str | None):
    """(user, colour, reason) for a raw vote value."""
    if value is None:
        return None, None, "null_value"
    if "," not in value:
        return None, None, "no_comma"
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return None, None, "missing_colour"
    user, colour = fields[0].lower(), fields[1].lower()
    return user, colour, None if colour in ("red", "green", "blue") else "colour_not_allowed"


def test_vote_parser_matches_model(spark):
    rng = random.Random(5)
    pieces = ["ann", "Bob", "", " ", "red", "RED", "Green", "blue ", "yellow", ",", "İ", "\n"]
    values = [None] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(0, 6)))
                       for _ in range(1500)]
    got = spark.createDataFrame([(v,) for v in values], "v string") \
        .select("v", parse_vote(F.col("v")).alias("p")).collect()
    for row in got:
        assert (row.p.user, row.p.colour, row.p.reason) == vote_model(row.v), row.v


def amount_model(doc: dict) -> int:
    a = doc["amount"]
    if isinstance(a, bool):
        return 1 if a else 0
    if isinstance(a, (int, float)) or isinstance(a, str):
        try:
            d = Decimal(str(a)) if not isinstance(a, float) else Decimal(repr(a))
        except InvalidOperation:
            return 0
        if not d.is_finite():
            return 0
        n = int(d)
        return n if -(2 ** 63) <= n < 2 ** 63 else 0
    return 0


TIME_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z")


def time_model(text) -> dt.datetime | None:
    if not isinstance(text, str) or not TIME_SHAPE.fullmatch(text):
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = text[20:-1] if "." in text else ""
    return base + dt.timedelta(milliseconds=int((frac[:3] + "000")[:3]))


def decode_model(value: str):
    """(amount, event_time, reason) for a payload, by the decoding rules."""
    try:
        doc = json.loads(value)
    except ValueError:
        return None, None, "bad_json"
    if not isinstance(doc, dict):
        return None, None, "bad_json"
    if "amount" not in doc:
        return None, None, "missing_amount"
    if "time" not in doc:
        return None, None, "missing_time"
    t = time_model(doc["time"])
    if t is None:
        return None, None, "bad_time"
    return amount_model(doc), t, None


def test_decoder_matches_model(spark):
    rng = random.Random(8)
    amounts = ["12", "-7", "0", "12.9", "-2.5", '"12"', '"4.75"', '"x"', "true", "false", "null",
               "[1]", '{"a":1}', "3000000000", '"  "', '""']
    times = ['"2026-05-01T10:00:00Z"', '"2026-05-01T10:00:00.123456Z"', '"2026-05-01T10:00:00.5Z"',
             '"2026-05-01"', '"2026-13-40T99:00:00Z"', '""', "null", "12", '"yesterday"',
             '"2026-02-30T00:00:00Z"', '"1970-01-01T00:00:00Z"']
    values = []
    for _ in range(1200):
        fields = []
        if rng.random() < 0.9:
            fields.append(f'"amount":{rng.choice(amounts)}')
        if rng.random() < 0.9:
            fields.append(f'"time":{rng.choice(times)}')
        if rng.random() < 0.3:
            fields.append('"name":"n"')
        rng.shuffle(fields)
        text = "{" + ",".join(fields) + "}"
        if rng.random() < 0.05:
            # Made up for the test: a payload cut short, as a broken export would be.
            text = text[: rng.randrange(len(text))]
        if rng.random() < 0.03:
            text = "[" + text + "]"
        values.append(text)
    got = balances.decode(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    for row in got:
        assert (row.amount, row.event_time, row.reject_reason) == decode_model(row.value), row.value
