"""Edge-case rows appended to the smallest test tables.

All names, addresses, numbers, codes, keys and malformed JSON in this module are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

FINGERPRINT = ":".join(f"{byte:02x}" for byte in range(150, 182))

FRAGMENTS = [
    *(
        "jroe",
        "JRoe",
        "_jroe_",
        "@jroe",
        "user heron",
        "jroe heron",
        "heron",
        "/ heron",
        "émile",
        "two words",
    ),
    *("- heron (Additional comments)", "- newcomer7 (Additional comments)"),
    *("- a@b (Additional comments)", "Additional"),
    "jroe@lab.example.edu",
    *(
        "https://lab.example.org/home/jroe/jroe",
        "https://x.example.com/jroe/billing@hpc.example.org",
    ),
    *(
        "roe.12",
        "é.roe.12",
        "xéroe.12",
        "a𝒜roe.12",
        "roe.12x",
        "Roe.7@lab.example.edu",
        "r.1",
    ),
    *("Twitter: @one @two", "LinkedIn", "(bluesky)", "@late", "@"),
    *(
        "Jane Roe",
        "JANE  ROE",
        "jane roe-Smith",
        "Ærin O'Døll",
        "ÆRIN O'DØLL",
        "Мария Иванова",
        "ΝΙΚΟΣ ΖΑΡΟΣ",
        "Solo",
    ),
    *(
        "ZZA0001",
        "xzza0001x",
        "Zza0001",
        "ZZA0001_ZZA0002",
        "q.7",
        "https://lab.example.org/a-b",
    ),
    *("Acme", "ACME, Inc.", "acme inc", "Acme Tools"),
    *("Acme Tools LLC", "Bolt & Co", "Bolt\nCo.", "Bolt", "Nut Co Works"),
    *(
        "Nut Co",
        "Nut Ltd",
        '"Odd Name" Ltd.',
        "lower co",
        ", inc.",
        "McCoy LLC",
        "Élan Co",
        "corp.",
    ),
    *("a+b@lab.example.COM", "x@lab.invalid", "Billing@hpc.example.org"),
    *("o'neil-x@lab.example.org", "@a-b@c.org", "a@b+c@d.org"),
    *("j.?roe@?lab.?example.?edu", "j?r@lab.example.edu", "mail", "Contact"),
    *("302-555-0199", "+1 (219) 555-0100", "+44 20 7946 0958"),
    *("1700000000", "2000000000", "12:30,3025550199", "(302)555.0199"),
    *("12 North Hall, Mail Stop 4B", "Some College"),
    *("4 Elm Road\nDover, DE 19901-1234 USA", "PO BOX 14507", "inbox 123"),
    *(
        "3 Süd Wing mail  stop Z\nOld Institute\n9 Oak Way, Dover DE 19901",
        "880 THALORN WAY, Aboton, XN 85956",
    ),
    *(
        "10.0.0.1",
        "10.?0.?0.1",
        "256.1.1.1",
        "1.2.3.4.5",
        "IP",
        "ipv6",
        "2001:db8:0:0:0:0:0:1",
        "fe80::1",
    ),
    *(
        "host:8080",
        "host: 70000",
        ":\n22",
        "run.PY:12",
        "json: 5",
        "12:30: 80",
        "at: 12:30",
    ),
    *("xxjson:5", "10.0.0.1:80", "on 0000080", "PORT 65536", "port"),
    *("access", "Code", "482913", "AB23CD", "ABAQUS", "AB01CD", "KERNEL"),
    *(
        "123-45-6789",
        "é123-45-6789",
        "666-45-6789",
        "123-00-6789",
        "123-45-0000",
        "900-45-6789",
    ),
    *(
        FINGERPRINT,
        FINGERPRINT[:59],
        "MD5:" + FINGERPRINT[:47],
        ":".join(["10"] * 16),
        "ssh",
        "known_hosts",
    ),
    *("lab.example.org", "(HTTP://Lab.Example.org:8080/a?b#c).", "run.sh"),
    *("run.sh/x", "lab.example.org?pwd=1", "a-http://b.org", "é-lab.org"),
    *(
        "https://www.hpc.example.org/node/1/submission/22",
        "https://www.hpc.example.org/personal",
        "acme.com/Acme",
    ),
    *("ID-12345678", "badge", "SHA256:c2FtcGxlS2V5+/8=", "job 1234567"),
    *("Done.", "Why?!", "...", "😀", "𝒜𝒷", "e\u0301", "½", "日本語"),
    *("\ufeff", "\x00", "\x1c", "<b>", "&", "NA", '"', "\\", "_"),
]
SEPARATORS = [" "] * 8 + [
    "",
    "",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\u00a0",
    "  ",
    ", ",
    ". ",
    "-",
    "/",
    "\u2028",
    "\x85",
]
TYPES = [
    "PERSON",
    "PERSON",
    "LOCATION",
    "ADDRESS",
    "EMAIL_ADDRESS",
    "PHONE_NUMBER",
    "USERNAME",
    "SECRET_URL_IP",
]
LABELS = ["CLIENT_NAME", "PERSON", "ADDRESS", "USERNAME", "SSN"]
FIRST_ID = 9_000_000
FIXED_TIMESTAMP = datetime(2024, 6, 30, 23, 30, tzinfo=UTC)

ANNOTATION_ENTRIES = [
    [
        "Jane Roe wrote",
        {"entities": [[0, 8, "CLIENT_NAME"], ["-3", "4", "CLIENT_NAME"]], "note": 1},
    ],
    ["😀 no labels", {"entities": []}],
    ["", {"entities": []}],
    ["\n", {"entities": []}],
    ["\n\n", {"entities": [[0, 2147483647, "SSN"]]}],
    *([text, {"entities": []}] for text in (12, None, ["list"], True)),
    *(
        ["bad list", payload]
        for payload in (
            {},
            None,
            [],
            {"entities": None},
            {"entities": "[]"},
            '{"entities": []}',
        )
    ),
    *(
        ["bad offset", {"entities": [[start, 3, "SSN"]]}]
        for start in (1.5, 1.0, True, None, "x", "1.0", "", 2**31, [1])
    ),
    *(
        ["bad entity", {"entities": [[0, 1, "SSN"], entity]}]
        for entity in ([0, 1, 2], [0, 1], [0, 1, "SSN", 4], None, "abc")
    ),
    ["three parts", {"entities": []}, 1],
    {"text": "an object"},
    '["an entry as a string", {"entities": []}]',
    ['"quoted" \\', {"entities": [[0, 1, ""]]}],
    None,
    ["Jane Roe wrote", {"entities": [[5, 8, "client_name"]]}],
]


def random_text(rng, num_fragments):
    """Concatenate random fragments, often with empty or unusual separators."""
    return "".join(
        rng.choice(FRAGMENTS) + rng.choice(SEPARATORS) for _ in range(num_fragments)
    )


def random_range(rng, text):
    start = rng.randint(-2, len(text or "") + 1)
    return {
        "start_pos": start,
        "end_pos": start + rng.choice([-1, 0, 1, 1, 2, 3, 5, 8, 13, 40, 1024, 1500]),
    }


def generate_edge_case_rows(seed=7, num_texts=120):
    """Return the edge-case rows to append, keyed by table name."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \n",
        *FRAGMENTS,
        *(random_text(rng, 25) for _ in range(num_texts)),
        random_text(rng, 400),
    ]
    tickets = [
        {
            "doc_id": FIRST_ID + n,
            "path": rng.choice(
                ["odd.d/t{}", "odd.d/_t {}.a.txt", "odd/.t{}", "odd/é%20#{}.gz"]
            ).format(n // 8),
            "queue": rng.choice([None, "odd", "Odd"]),
            "requester": "ghost" if not text else rng.choice([None, "jroe"]),
            "modified_at": FIXED_TIMESTAMP + timedelta(hours=rng.randint(0, 2)),
            "arrived_at": FIXED_TIMESTAMP + timedelta(hours=rng.randint(0, 2)),
            "text": text,
        }
        for n, text in enumerate(texts)
    ]
    scores = [0.2, 0.5, 0.5, 0.85, 1.0, None, 0.0, 1.5, float("nan")]
    model_spans = [
        {
            "doc_id": FIRST_ID + n,
            **random_range(rng, text),
            "entity_type": rng.choice(TYPES),
            "score": rng.choice([*scores, rng.random(), rng.random()]),
            "model": "odd",
        }
        for n, text in enumerate([*texts, "a ticket that was never delivered"])
        for _ in range(2 + len(text or "") // 12)
    ]
    model_spans += [
        {**model_spans[-20], "start_pos": start, "end_pos": 2**31 - 1, "score": 0.5}
        for start in (-(2**31), 7)
    ]
    incomplete_entities = [
        None,
        {"start_pos": None, "end_pos": 1, "label": "SSN"},
        {"start_pos": 0, "end_pos": 1, "label": None},
    ]
    labelled_samples = [
        (
            text,
            [
                {**random_range(rng, text), "label": rng.choice(LABELS)}
                for _ in range(14)
            ],
        )
        for text in texts[:3] + texts[-num_texts // 3 :]
    ]
    labelled_samples += [
        (
            "a\tb",
            [{"start_pos": 1, "end_pos": 2, "label": "SSN"}, *incomplete_entities],
        ),
        ("no list", None),
    ]
    labels = ["O", "O", "PERSON", "CLIENT_NAME", "ADDRESS"]
    annotations_json = json.dumps({"annotations": ANNOTATION_ENTRIES})
    annotation_files = [
        annotations_json,
        annotations_json + " x",
        annotations_json[:-5],
        f"{annotations_json},{annotations_json}",
        f'{annotations_json},""]',
        "[]",
        '{"annotations": {}}',
        " ",
        None,
    ]
    thread_exports = [
        None,
        "",
        "<new_ticket>",
        "access<new_ticket>482913 <NEW_TICKET> <new_ticket>\u00a0",
        "<new_ticket>".join(texts[-9:]),
    ]

    def make_file_rows(extension, contents):
        return [
            {
                "file_name": f"_ödd {n}.{extension}",
                "saved_at": FIXED_TIMESTAMP,
                "content": c,
            }
            for n, c in enumerate(contents)
        ]

    return {
        "tickets": tickets + tickets[::9],
        "model_spans": model_spans + model_spans[::9],
        "documents": [
            {"doc_id": FIRST_ID + n, "text": text} for n, text in enumerate(texts)
        ],
        "annotated_tickets": [
            {
                "sample_id": FIRST_ID + n,
                "text": text,
                "entities": entities and entities + entities[:1],
            }
            for n, (text, entities) in enumerate(labelled_samples)
        ],
        "split_manifest": [
            {"sample_id": FIRST_ID, "split_name": "test"},
            {"sample_id": -1, "split_name": "dev"},
        ],
        "experiment_rows": [
            {
                "run_id": run_id,
                "sentence_id": FIRST_ID,
                "token_index": index,
                "token": rng.choice(
                    [
                        None,
                        "",
                        ",",
                        '"',
                        "\r\n",
                        "NA",
                        "null",
                        "Word",
                        "word",
                        "½",
                        " x ",
                    ]
                ),
                "annotation": rng.choice(run_labels),
                "prediction": rng.choice(run_labels),
                "sentence": rng.choice([None, 'He said "no",\r\nand left\\']),
            }
            for run_id, run_labels in (
                ("20300101-000000", labels),
                ("20300102-000000", ["O"]),
                ("20300103-000000", labels),
            )
            for index in rng.sample(range(150), 120)
        ],
        "thread_files": make_file_rows("txt", thread_exports),
        "annotation_files": make_file_rows("json", annotation_files),
        "user_accounts": [
            {"username": username, "full_name": name}
            for username, name in [
                ("jroe", "Jane Roe"),
                ("jroe", "Jane  Roe-Smith"),
                ("heron", "Ærin O'Døll"),
                ("two words", "Мария Иванова"),
                ("émile", "Νικος Ζαρος"),
                (' quoted", ', "Solo"),
                ("\u00a0", None),
                (None, " "),
            ]
        ],
        "companies": [
            {"company": company}
            for company in (
                "ACME, INC.",
                " Acme\u00a0Tools  LLC",
                "BOLT & CO",
                "NUT CO WORKS",
                "& SONS",
                "\t",
                None,
            )
        ],
        "projects": [
            {"project_code": code}
            for code in ("ZZA0001", "ZZA0002", "Q.7", "a-b", " ZZA", "\n", None)
        ],
        "word_lists": [
            {"kind": "vocabulary", "entry": entry} for entry in ("heron", "kernel")
        ],
    }
