"""Small edge-case versions of all input tables, skewed so that one hot key has a third of the rows.

All names, notes and model replies are synthetic, including the malformed ones.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta

from carestrata import schema
from tests.helpers import write_parquet_table

HOT_CUSTOMER = "CUST"
CUSTOMER_IDS = [f"CUST_{number:06d}" for number in range(30)]

EDGE_CASE_NAMES = [
    "clinical_notes/CUST_000007_note_2020-1-5.json",
    "clinical_notes/CUST_000007_note_20200230.json",
    "clinical_notes/CUST_000007_note_2020115.json",
    "clinical_notes/CUST_000007_note_00000101.json",
    "clinical_notes/CUST_000007_note_20200115\n.json",
    "clinical_notes/old/CUST_000007_20200115.json",
    "clinical_notes/A_note_20200115_note_x.json",
    "clinical_notes/A.json_note_20200115.json.json",
    "clinical_notes/20200115.json",
    "clinical_notes/_manifest.json",
    "clinical_notes/.json",
    "clinical_notes/clínica 😀/Zoë_note_20211231.json",
    f"clinical_notes/{'😀' * 20}_note_20200115.json",
    f"clinical_notes/{'x' * 21}_note_20200115.json",
    f"clinical_notes/{'deep/' * 50}NEW_note_20200115.json",
    "clinical_notes/CUST_000001_note_20200115.JSON",
    "exports/clinical_notes/CUST_000001_note_20200115.json",
]

EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    '{"text": null}',
    '{"text": 7}',
    '{"text": ["a"]}',
    '{"Text": "wrong case"}',
    '{"text": " \\u001c\\u0085\\u2003\\n"}',
    '{"text": "\\u200b"}',
    '{"text": 1, "text": "last wins", "customer_id": 5, "note_date": null}',
    '{"text": "cut off',
    '{"text": "trailing"} words',
    '[{"text": "in a list"}]',
]

EDGE_CASE_REPLIES = [
    None,
    "",
    "null",
    "{}",
    '{"Age": "45"',
    '[{"Age": "45"}]',
    "{'Age': '45'}",
    '{"Age": "45",}',
    '{"Age": "45"} Anything else?',
    '```json\n{"Age": "45"}\n```',
    '{"risk_score": NaN}',
    '{"age": "45", "Risk_Score": 0.4}',
    '{"Age": 0, "Gender": "", "Height": false, "Weight": [], "diagnosis": {}, "risk_score": 0.0}',
    '{"Age": "0", "Height": true, "Weight": 80.50, "risk_score": "high"}',
    '{"Age": "1", "Age": 2, "risk_score": 0.0001, "medical_department": "cardiology"}',
    '{"risk_score": false, "medical_department": 3, "symptoms": ["fever"]}',
    '{"risk_score": 1.3, "symptoms": "none", "medical_department": ""}',
    '{"symptoms": {"a": 1, "a": 2, "Fever": null, "B": true, " RÂLES  x": "0.5", "": -0.2}}',
    '{"symptoms": {"Chest Pain": 0.80, "chest pain": 0.8, "chest_pain": 0.9}}',
    json.dumps({"Age": "45", "diagnosis": "d" * 101}),
    json.dumps({"diagnosis": "😀" * 100}),
    json.dumps({"Age": "45", "symptoms": {"s" * 101: 0.5}}),
]

EDGE_CASE_NUMBERS = [
    None,
    "",
    "45 years",
    ".5",
    "-1",
    "1e-05",
    " 0.4",
    "45\n",
    "６０",
    "nan",
    "60.",
    "1.3",
]
DEPARTMENTS = (
    ["Cardiology"] * 5 + ["Neurology"] * 2 + ["cardiology", "Pédiatrie", "", None]
)
CATEGORIES = [
    "Skin",
    "skin",
    "Unknown",
    "",
    "Œsophageal",
    "Circulatory",
    "😀",
    "￿",
    None,
]


def record_id(object_name):
    return hashlib.md5(f"store://notes/{object_name}".encode()).hexdigest()[:20]


def write_input_tables(output_dir):
    """Write all input tables to `output_dir`."""
    rng = random.Random(7)
    objects = _make_objects(rng)
    records = _make_records(rng, objects)
    tables = {
        schema.CORPUS: _make_corpus(rng),
        schema.OBJECTS: objects + objects[:1] * 130 + objects[-5:],
        schema.REPLIES: _make_replies(rng, objects),
        schema.RECORDS: records,
        schema.FEATURES: _make_features(rng, records)
        + _make_early_arriving_features(objects),
        **_make_parent_tables(rng),
        **_make_raw_loads(rng),
    }
    tables |= _make_contract_child_tables() | {
        schema.CORPUS_REPLIES: _make_corpus_replies(tables[schema.CORPUS])
    }
    for table, rows in tables.items():
        write_parquet_table(
            f"{output_dir}/{table.name}.parquet", table, rng.sample(rows, len(rows))
        )


def _random_customer_id(rng):
    if rng.random() < 1 / 3:
        return HOT_CUSTOMER
    return rng.choice([*CUSTOMER_IDS, None, "", "CUST_UNKNOWN", "cust_000001"])


def _random_date(rng):
    return rng.choice(
        [None, *(date(2019, 12, 31) + timedelta(61 * step) for step in range(7))]
    )


def _random_timestamp(rng):
    return datetime(2024, 4, 29) + timedelta(hours=12 * rng.randrange(8))


def _make_corpus(rng):
    ids = (
        ["hot"] * 100
        + [None, None, "a", "A", "a "]
        + [str(n % 230) for n in range(240)]
    )
    texts = [None, "", " ", "é", "é", 'This 40-year-old man had a "cough"\nand fever.']
    texts += [f"This {age}-year-old woman had chest pain." for age in range(20, 90, 9)]
    positions = rng.sample(range(-(10**12), 10**12), len(ids))
    return [
        {"pos": pos, "idx": idx, "note": rng.choice(texts)}
        for pos, idx in zip(positions, ids)
    ]


def _make_objects(rng):
    names = [
        f"clinical_notes/{n}/{CUSTOMER_IDS[n % 30]}_note_20200115.json"
        for n in range(250)
    ]
    customer_ids = [
        HOT_CUSTOMER,
        CUSTOMER_IDS[1],
        " NEW ",
        "",
        "😀" * 20,
        "x" * 21,
        HOT_CUSTOMER,
    ]
    bodies = [
        json.dumps({"customer_id": cid, "note_date": "2019-12-31", "text": " Fever. "})
        for cid in customer_ids
    ]
    return [
        {
            "object_name": name,
            "size_bytes": rng.choice([None, 0, 512, 1024, 1024]),
            "updated_at": _random_timestamp(rng),
            "body": (
                EDGE_CASE_BODIES[n // 4 % len(EDGE_CASE_BODIES)]
                if n % 4 == 3
                else bodies[n % len(bodies)]
            ),
        }
        for n, name in enumerate(names + EDGE_CASE_NAMES)
    ]


def _make_records(rng, objects):
    def make_record(name):
        object_path = f"store://notes/{name}"
        shared_path = f"store://notes/{objects[0]['object_name']}"
        return {
            "health_data_id": record_id(name),
            "customer_id": _random_customer_id(rng),
            "source_id": rng.choice(["SRC_001", "SRC_001", "SRC_002", "src_001", None]),
            "data_type": rng.choice(
                ["clinical_note"] * 12 + ["Clinical_Note", "lab_report", None]
            ),
            "file_path": rng.choice(
                [object_path] * 12 + [shared_path] * 4 + [None, "store://notes/gone"]
            ),
            "file_size_kb": rng.choice([None, 1.0, 1.0, 1.00005, 0.5]),
            "diagnosis": rng.choice([None, None, "Angina", "angina", "d" * 101]),
            "disease_category": rng.choice(CATEGORIES),
            "sex": rng.choice(["F", "M", None, "male"]),
            "collection_date": _random_date(rng),
            "ingestion_timestamp": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            "annotation_status": rng.choice(["CLUSTERED"] * 8 + ["clustered", None]),
            "data_quality_score": rng.choice(
                [0.0, 1.0, 3.0] * 4 + [0.5, 4.0, None, float("nan")]
            ),
            "processed_flag": rng.choice(["TRUE", "FALSE", "true", "TRUE ", "", None]),
        }

    return [make_record(row["object_name"]) for row in objects[:210]]


def _make_features(rng, records):
    ids = [row["health_data_id"] for row in records[:150]]
    features = []
    for health_data_id in [*ids, None, "no such record"]:
        features += [
            (health_data_id, "demographic", "age", str(rng.randrange(1, 99)))
        ] * rng.choice([0, 1, 1, 2])
        features += [
            (health_data_id, "risk", "risk_score", str(rng.randrange(30, 60) / 100))
        ]
        features += [
            (health_data_id, "category", "medical_department", rng.choice(DEPARTMENTS))
        ]
        optional_features = [
            ("demographic", "age", rng.choice(EDGE_CASE_NUMBERS)),
            (
                rng.choice(["risk", "risk_score"]),
                "risk_score",
                rng.choice(EDGE_CASE_NUMBERS),
            ),
            (
                "demographic",
                "gender",
                rng.choice(["Male", "FEMALE", "male ", "F", None]),
            ),
            (
                "diagnosis",
                "primary_diagnosis",
                rng.choice(["Gout", "GOUT", "Œdème", None]),
            ),
            (
                "symptom",
                rng.choice([*"abcdefghijklm", None]),
                rng.choice(["0.5", "1", "None"]),
            ),
            (rng.choice(["Symptom", "embedding", "", None]), None, None),
        ]
        features += [
            (health_data_id, *feature)
            for feature in rng.choices(optional_features, k=3)
        ]
    features += [
        (ids[0], "symptom", f"s{n % 5}", str(n / 1000))
        for n in range(len(features) // 2)
    ]
    columns = ("health_data_id", "feature_type", "feature_name", "feature_value")
    return [
        dict(zip(columns, feature))
        | {"extraction_method": "hosted-llm" if n % 7 else None}
        | {
            "feature_id": f"f{n}",
            "created_timestamp": None if n % 9 == 0 else _random_timestamp(rng),
        }
        for n, feature in enumerate(features)
    ]


def _make_early_arriving_features(objects):
    """Build features that were stored before their notes were catalogued."""
    ids = [record_id(row["object_name"]) for row in objects[210:222]]
    return [
        {"feature_id": health_data_id, "health_data_id": health_data_id}
        for health_data_id in ids
    ]


def _make_replies(rng, objects):
    ids = [record_id(row["object_name"]) for row in objects[130:]]
    rows = [
        {
            "reply_id": 1000 - n,
            "health_data_id": health_data_id,
            "replied_at": _random_timestamp(rng),
            "model_version": rng.choice(["v1", "v2", None]),
            "reply": EDGE_CASE_REPLIES[n % len(EDGE_CASE_REPLIES)],
        }
        for n, health_data_id in enumerate(rng.choices(ids, k=200) + ids[-30:-29] * 100)
    ]
    return rows + rows[:20]


def _make_parent_tables(rng):
    statuses = ["CLOSED", "CLOSED", "ACTIVE", "closed", None]
    return {
        schema.CUSTOMERS: [
            {
                "customer_id": customer_id,
                "first_name": "",
                "last_name": "n" * 51,
                "status": statuses[n % 5],
            }
            for n, customer_id in enumerate([HOT_CUSTOMER, "", *CUSTOMER_IDS[:27]])
        ],
        schema.SOURCES: [
            {"source_id": f"SRC_00{n}", "source_name": f"Lab {n}"} for n in (1, 9)
        ],
        schema.ACCOUNTS: [
            {"account_id": f"A{n}", "status": statuses[n % 5]} for n in range(8)
        ],
        schema.ASSOCIATES: [
            {"associate_id": f"S{n}", "name": "n" * 50 * n} for n in range(4)
        ],
    }


def _make_raw_loads(rng):
    def random_key(n):
        return rng.choice([f"K{n}"] * 6 + ["hot"] * 3 + [None, "k" * 21])

    customer_ids = [*CUSTOMER_IDS[:12], None, "CUST_UNKNOWN"]
    amounts = [
        None,
        -1.0,
        0.0,
        100.0,
        100.5,
        float("nan"),
        float("inf"),
        *range(10, 90, 7),
    ]
    boundary_dates = [None, date(2024, 5, 31), date(2024, 6, 1), date(2024, 6, 2)]
    loads = {
        schema.CONTRACTS: [
            {
                "contract_id": random_key(n),
                "customer_id": CUSTOMER_IDS[0] if n < 25 else rng.choice(customer_ids),
                "account_id": rng.choice(["A0", "A0", "A2", "", None]),
                "associate_id": rng.choice(["S0", "S1", "S1", "S9", None]),
                "contract_type": (
                    "SOLO" if n < 25 else rng.choice(["HEALTH"] * 4 + [None, "t" * 51])
                ),
                "premium_amount": rng.choice(amounts),
                "status": rng.choice(
                    ["ACTIVE", "CANCELLED" if n > 60 else "ACTIVE", "active", None]
                ),
            }
            for n in range(130)
        ],
        schema.MEMBERSHIPS: [
            {
                "account_member_id": random_key(n),
                "customer_id": _random_customer_id(rng),
                "account_id": rng.choice(["A1"] * 3 + ["A0", "A2", "A5", "A99", None]),
                "start_date": rng.choice(boundary_dates),
                "end_date": rng.choice(boundary_dates),
            }
            for n in range(90)
        ],
        schema.BENEFICIARIES: [
            {
                "id": random_key(n),
                "associate_id": rng.choice(["S0", "S0", "S9", None]),
                "beneficiary_customer_id": rng.choice(
                    [*customer_ids, CUSTOMER_IDS[13]]
                ),
                "percentage_share": rng.choice(amounts),
            }
            for n in range(40)
        ],
    }
    return {table: rows + rows[::5] for table, rows in loads.items()}


def _make_contract_child_tables():
    contract_ids = [
        *(f"K{n}" for n in range(40, 130)),
        *["hot"] * 40,
        None,
        "",
        "k61",
        "K61 ",
        "k" * 21,
    ]
    child_tables = {}
    for table, column in (
        (schema.CONTRACT_BENEFITS, "benefit_type"),
        (schema.CONTRACT_PREMIUMS, "status"),
    ):
        rows = [
            {table.key: n % 125, "contract_id": cid, column: "t" * n}
            for n, cid in enumerate(contract_ids)
        ]
        child_tables[table] = rows + rows[::5]
    return child_tables


def _make_corpus_replies(corpus):
    """Build a successful call for every distinct text, followed by a failed call for a few of them."""
    digests = sorted(
        {hashlib.md5((row["note"] or "").encode()).hexdigest() for row in corpus}
    )
    replies = [
        json.dumps({"Age": 20 + n, "risk_score": n % 5 / 5})
        for n in range(len(digests))
    ]
    return [
        {
            "reply_id": n,
            "note_md5": digest,
            "replied_at": datetime(2024, 5, 1),
            "reply": reply,
        }
        for n, (digest, reply) in enumerate(zip(digests * 2, replies + [None] * 3))
    ]
