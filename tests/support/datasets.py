"""Small input datasets. All texts, files and requests are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
REVIEW_SCHEMA = pa.schema({"review": pa.string(), "label": pa.int64()})
SCHEMAS = {
    "reviews_train": REVIEW_SCHEMA,
    "reviews_test": REVIEW_SCHEMA,
    "review_uploads": pa.schema(
        {
            "upload_id": pa.int64(),
            "split_name": pa.string(),
            "uploaded_at": UTC_TIMESTAMP,
            "content": pa.string(),
        }
    ),
    "review_exports": pa.schema(
        {"export_id": pa.int64(), "split_name": pa.string(), "content": pa.string()}
    ),
    "new_reviews": pa.schema(
        [
            ("review_id", pa.int64()),
            ("product_id", pa.int64()),
            ("submitted_at", UTC_TIMESTAMP),
            *REVIEW_SCHEMA,
        ]
    ),
    "scoring_requests": pa.schema(
        {"request_id": pa.int64(), "received_at": UTC_TIMESTAMP, "body": pa.string()}
    ),
    "stop_words": pa.schema({"word": pa.string()}),
    "model_versions": pa.schema(
        {
            "model_version": pa.int64(),
            "run_name": pa.string(),
            "registered_at": UTC_TIMESTAMP,
            "num_features": pa.int32(),
            "max_iter": pa.int32(),
            "reg_param": pa.float64(),
            "elastic_net": pa.float64(),
            "min_doc_freq": pa.int32(),
            "intercept": pa.float64(),
        }
    ),
    "model_weights": pa.schema(
        {
            "model_version": pa.int64(),
            "slot": pa.int64(),
            "idf": pa.float64(),
            "coefficient": pa.float64(),
        }
    ),
}

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
STOP_WORDS = ("the", "is", "not", "a", "it's", "this")
POSITIVE_WORDS = ("good", "great", "sturdy", "amazing!", "café")
NEGATIVE_WORDS = ("bad", "broken", "flimsy", "terrible", "loud,")
NEUTRAL_WORDS = ("lamp", "kettle", "blue", "box", "handle", "\U0001f600", *STOP_WORDS)
DUPLICATE_TEXT = "Works as described."

EDGE_CASE_TEXTS = (
    None,
    "",
    "   ",
    "\t",
    "\r\n",
    "<br/>",
    "\xa0",
    "the is not",
    "good",
    "GOOD",
    " good ",
    "good  lamp\t\n",
    "<b>good</b>",
    "go<i>od</i>",
    "a < b and c > d",
    "x <> y &amp; z < w",
    "<a\nhref='x'>bad</a> box",
    "a\x0bb\x0cc",
    'say "bad", then C:\\temp\\',
    "CAFÉ cafe\u0301 Жук 取手",
    "x" * 99,
    "x" * 100,
    "\U0001f600" * 499,
    "y" * 500,
    "z" * 999,
    "z" * 1000,
    "good " * 4000 + "broken",
)

EDGE_CASE_FILES = (
    None,
    "",
    "\r\n\n",
    "Review,Label",
    "\ufeffLabel,Review\r\n",
    "review,label\nfine,2\n",
    "Review,Label,Stars\nfine,2,5\n",
    '\n\n"Label","Review"\r\n2,"two\r\nlines, ""quoted"""\r\n\r\n,\r\n"",""\r\n1,  spaces stay  ',
    "Review,Label\none field\nthree,2,fields\nword,two\ndecimal,2.0\nplus,+1\nblank, 1\nhuge,9223372036854775808\n \n",
    "Review,Label\nlowest,-9223372036854775808\nzeros,007\n100%25 \uffff%FF,1\n#not a comment,2\nsame,1\nsame,1\n",
)

EDGE_CASE_BODIES = (
    None,
    "",
    "null",
    "Review=good",
    "[]",
    '[{"dataframe_records": []}]',
    "{}",
    '{"dataframe_records": null}',
    '{"dataframe_records": "good"}',
    '{"dataframe_records": {"Review": "good"}}',
    '{"dataframe_records": []}',
    '{"dataframe_records": [{"Review": "good"}',
    '{"dataframe_records": [{"Review": "good"}]} trailing',
    '{"dataframe_records": []}, {"dataframe_records": []}',
    "{'dataframe_records': []}",
    '{"Dataframe_Records": [{"Review": "good"}]}',
    '{"dataframe_records": [null, {}, {"review": "good"}, {"Review": null}, {"Review": ""}]}',
    '{"dataframe_records": [7, {"Review": "bad"}, "good", [], {"Review": "good"}]}',
    '\n{\n "x": [1], "dataframe_records": [\n'
    '  {"label_idx": "0", "Review": "caf\\u00e9\\n\\"good\\"", "y": {}}\n ]\n}\n',
    '{"dataframe_records":[{"Review":"good"}]},null]} junk',
    '{"dataframe_records":[{"Review":"good"}]},null],"x":[1',
    '{}],"items":[{},{"dataframe_records":[{"Review":"good"}]}',
    '{"dataframe_records":[{"Review":"good","x":1,"x":2},5]}',
    '{"dataframe_records":["{\\"Review\\":\\"good\\"}",[{"Review":"good"}],{"Review":"\\"bad\\\\"}],"seal":[1]}',
    '{"dataframe_records":[{"Review":"good","label_idx":' + "9" * 1200 + "}]}",
    '{"dataframe_records":[{"Review":"good"}],"x":' + "[" * 1100 + "]" * 1100 + "}",
)


def reviews(count: int, seed: int) -> list[dict]:
    """Generate reviews whose sentiment words mostly match their label."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        label = rng.choice((1, 2))
        matching_words, opposite_words = (
            (POSITIVE_WORDS, NEGATIVE_WORDS)
            if label == 2
            else (NEGATIVE_WORDS, POSITIVE_WORDS)
        )
        words = rng.choices(matching_words, k=2) + rng.choices(
            opposite_words, k=rng.choice((0, 0, 1, 2))
        )
        words += rng.choices(NEUTRAL_WORDS, k=rng.randint(0, 8))
        rng.shuffle(words)
        rows.append({"review": " ".join(words), "label": label})
    return rows


def edge_case_reviews(count: int, seed: int) -> list[dict]:
    """Generate regular reviews plus each edge-case text under several labels.

    About a third of the rows share one duplicate text, which skews the data.
    """
    rows = reviews(count, seed)
    rows += [
        {"review": text, "label": label}
        for text in EDGE_CASE_TEXTS
        for label in (1, 2, None)
    ]
    rows += [{"review": "good lamp", "label": label} for label in (-1, 0, 3, 5)]
    rows += rows[::7]
    rows += [{"review": DUPLICATE_TEXT, "label": 2}] * (len(rows) // 2)
    random.Random(seed).shuffle(rows)
    return rows


def csv_content(
    rows: list[dict], header: tuple[str, str] = ("Review", "Label"), **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerows(
        [header, *([row[name.lower()] for name in header] for row in rows)]
    )
    return buffer.getvalue()


def request_body(*texts: str | None) -> str:
    return json.dumps(
        {"dataframe_records": [{"Review": text, "label_idx": 0} for text in texts]}
    )


def edge_case_tables() -> dict[str, list[dict]]:
    train = edge_case_reviews(240, seed=1)
    test = edge_case_reviews(80, seed=2)
    incoming = edge_case_reviews(40, seed=3)
    files = [("train", content) for content in EDGE_CASE_FILES]
    files += [("train", csv_content(train)), ("train", csv_content(train[:20]))] * 2
    files += [("test", csv_content(test, ("Label", "Review"), quoting=csv.QUOTE_ALL))]
    files += [("held out/a+b 5%", csv_content(test[:9]))]
    bodies = [
        *EDGE_CASE_BODIES,
        request_body(*EDGE_CASE_TEXTS),
        *(request_body(row["review"], "good") for row in reviews(20, 4)),
    ]

    def make_timestamp(index: int) -> datetime:
        return START + timedelta(hours=(index * 37) % 400, microseconds=-(index % 2))

    product_ids = (None, 1, 1, 2, 3)
    new_reviews = [
        {
            "review_id": index,
            "product_id": product_ids[index % 5],
            "submitted_at": make_timestamp(index),
            **row,
        }
        for index, row in enumerate(incoming)
    ]
    requests = [
        {"request_id": -index, "received_at": make_timestamp(index % 9), "body": body}
        for index, body in enumerate(bodies)
    ]
    return {
        **empty_tables(),
        "reviews_train": train,
        "reviews_test": test,
        "review_uploads": [
            {
                "upload_id": index,
                "split_name": split,
                "uploaded_at": START,
                "content": content,
            }
            for index, (split, content) in enumerate(files)
        ],
        "review_exports": [
            {"export_id": index, "split_name": split, "content": content}
            for index, (split, content) in enumerate(files)
        ],
        "new_reviews": new_reviews + new_reviews[::4] + new_reviews[:1] * 50,
        "scoring_requests": requests + requests[::2] + requests[-1:] * 20,
    }


def empty_tables() -> dict[str, list[dict]]:
    """Return tables that are empty except for the stop words and three model versions.

    Version 2 has no weights. Version 7 also has weights for two out-of-range slots that no token can hash to.
    """
    versions = [
        {
            "model_version": version,
            "run_name": f"run_{version}",
            "registered_at": START - timedelta(days=version),
            "num_features": plain.NUM_FEATURES,
            "max_iter": 20,
            "reg_param": 0.01,
            "elastic_net": 0.0,
            "min_doc_freq": 5,
            "intercept": intercept,
        }
        for version, intercept in ((7, 0.0), (1, -0.25), (2, 0.5))
    ]
    # The weights are exact binary fractions, so margins do not depend on floating-point summation order.
    signs = {
        **dict.fromkeys(POSITIVE_WORDS, 1),
        **dict.fromkeys(NEGATIVE_WORDS, -1),
        "": -1,
        "lamp": 0,
        "the": 1,
    }
    weights = [
        {
            "model_version": version,
            "slot": plain.slot(word),
            "idf": 1.5,
            "coefficient": sign * (1 + len(word) % version) / 8,
        }
        for version in (1, 7)
        for word, sign in signs.items()
    ]
    weights += [
        {"model_version": 7, "slot": slot, "idf": 1.0, "coefficient": 9.0}
        for slot in (-1, plain.NUM_FEATURES)
    ]
    stop_words = [{"word": word} for word in STOP_WORDS]
    static_tables = {
        "stop_words": stop_words,
        "model_versions": versions,
        "model_weights": weights,
    }
    return {name: static_tables.get(name, []) for name in SCHEMAS}


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)
