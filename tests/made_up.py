"""Test flows, messages and predictions. All data, including malformed records, is synthetic."""

import json
import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 9, 1, 30)

WEB_FLOW = {
    "flow_id": 0,
    "started_at": START,
    "capture": "campus",
    "src_addr": "10.1.0.39",
    "dst_addr": "192.0.2.10",
    "src_port": 50066,
    "dst_port": 443,
    "protocol": 6,
    "l7_proto": 91,
    "in_bytes": 3665,
    "in_pkts": 24,
    "out_bytes": 24851,
    "out_pkts": 28,
    "tcp_flags": 27,
    "duration_ms": 2900,
    "min_ttl": 58,
    "max_ttl": 58,
    "longest_pkt": 1500,
    "shortest_pkt": 40,
    "in_rate": 1263.8,
    "out_rate": 8569.3,
    "retrans_pkts": 0,
    "tcp_win_max": 8192,
    "dns_query_type": 0,
    "icmp_type": 0,
    "app_info": "shop.example",
    "label": 0,
    "attack": "benign",
}
LOGIN_ATTACK = {
    **WEB_FLOW,
    "src_addr": "100.64.0.23",
    "dst_port": 22,
    "l7_proto": 92,
    "in_bytes": 1561,
    "in_pkts": 13,
    "out_bytes": 1615,
    "out_pkts": 11,
    "duration_ms": 1637,
    "longest_pkt": 346,
    "in_rate": 953.6,
    "out_rate": 986.6,
    "tcp_win_max": 1024,
    "app_info": None,
    "label": 1,
    "attack": "bruteforce",
}

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "a,b",
    'say "hi", twice',
    "back\\slash\\",
    "tab\there",
    "two\nlines",
    "windows\r\nlines",
    "流量 📦",
    "nul\0byte",
    "non\uffffcharacters %00+",
    "long" * 6000,
]
EDGE_CASE_VALUES = [
    *({name: None} for name in WEB_FLOW if name != "flow_id"),
    *({"app_info": text} for text in EDGE_CASE_TEXTS),
    *({"in_rate": rate} for rate in (math.nan, math.inf, 0.0, 1.25e7, 2.5e-4, -3.5)),
    *({"out_rate": rate} for rate in (math.nan, -math.inf)),
    *({"attack": name} for name in (" Scan", "DDOS ", "", "  ", "worm")),
    *({"in_bytes": size} for size in (2**40 - 1, 2**40, 2**62)),
    {"label": -1},
    {"label": 2},
    {"duration_ms": -5},
    {"capture": "Campus"},
    {"src_port": None, "in_rate": math.nan},
    {"started_at": datetime(2025, 3, 9, 2, 30, 0, 1)},
]


def make_flow(flow_id: int, template: dict = WEB_FLOW, **overrides) -> dict:
    return {**template, "flow_id": flow_id, **overrides}


def as_csv(record: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, str) and (value == "" or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(_encode_non_finite(value))

    return ",".join(map(format_field, record.values()))


def as_json(record: dict, **layout) -> str:
    return json.dumps(
        {name: _encode_non_finite(value) for name, value in record.items()}, **layout
    )


def make_message(
    offset: int, payload, topic: str = "flows_csv", sent_at: datetime = START
) -> dict:
    return {
        "topic": topic,
        "partition_no": offset % 3,
        "msg_offset": offset,
        "sent_at": sent_at,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    flows = _make_edge_case_flows(rng)
    return {
        "flow_records": flows,
        "topic_messages": _make_edge_case_messages(flows, rng),
        "export_lines": _make_edge_case_lines(flows),
        "detector_log": _make_edge_case_predictions(rng),
    }


def create_data_dir(
    data_dir: Path, sample_dir: str, tables: dict[str, list[dict]]
) -> str:
    """Write the given tables to a data directory, reusing the sample schemas and models."""
    for name in ("schema_docs", "saved_models", "model_nodes", "pipeline_files"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    for name in ("flow_records", "topic_messages", "export_lines", "detector_log"):
        write_with_sample_schema(
            f"{sample_dir}/{name}.parquet",
            tables.get(name, []),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_with_sample_schema(sample_file: str, rows: list[dict], path: Path) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(sample_file)), path)


def _encode_non_finite(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def _make_edge_case_flows(rng: random.Random) -> list[dict]:
    flows = []
    for i, edge_case in enumerate([*EDGE_CASE_VALUES, *[{}] * 120]):
        template = rng.choice([WEB_FLOW, LOGIN_ATTACK])
        overrides = {
            "started_at": START + timedelta(minutes=10 * i),
            "capture": rng.choice(["campus", "plant", None]),
            "in_bytes": rng.randrange(40, 9000),
            "out_pkts": rng.randrange(40),
            "label": (
                template["label"] if rng.random() < 0.85 else 1 - template["label"]
            ),
        }
        flows.append(
            make_flow(10_000_000_000 + 3 * i, template, **{**overrides, **edge_case})
        )
    # Duplicates of a single flow make up a third of all rows.
    return flows + [make_flow(5, LOGIN_ATTACK)] * (len(flows) // 2)


def _make_malformed_csv() -> list[str]:
    valid_csv = as_csv(WEB_FLOW)
    bad_ports = ("443.0", "0x1bb", " 443", "443 ", "-", "99999999999", "+443")
    return [
        *(as_csv(make_flow(7, dst_port=port)) for port in bad_ports),
        as_csv(make_flow(8, in_rate="nan", started_at="2025-02-30T10:15:30.120000")),
        as_csv(make_flow(9, out_rate="1e3")).replace("443", '"443"'),
        ",".join(WEB_FLOW),
        valid_csv[:60],
        valid_csv + ",extra,fields",
        "1," + valid_csv,
        "",
        "   ",
    ]


def _make_edge_case_messages(flows: list[dict], rng: random.Random) -> list[dict]:
    valid_json = as_json(LOGIN_ATTACK)
    malformed_json = [
        *(
            as_json(make_flow(7, dst_port=port))
            for port in (443.0, "443", 2**40, {"port": 1}, True)
        ),
        as_json(make_flow(8, in_rate="1.5", started_at="soon", unknown={"flow_id": 1})),
        as_json({name.upper(): value for name, value in WEB_FLOW.items()}),
        as_json(LOGIN_ATTACK, indent=2, sort_keys=True),
        *(valid_json[:end] for end in (1, 30, -1)),
        f"[{valid_json}]",
        valid_json + " trailing",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
        as_csv(WEB_FLOW),
        "",
    ]
    topic_payloads = [
        *(
            ("flows_csv", text)
            for text in [*map(as_csv, flows), *_make_malformed_csv(), None]
        ),
        *(
            ("flows_json", text)
            for text in [*map(as_json, flows), *malformed_json, None]
        ),
        ("flows_csv", as_csv(WEB_FLOW).encode().replace(b"shop", b"sh\xffp?")),
        ("flows_json", as_json(WEB_FLOW).encode().replace(b"shop", b"sh\xffp?")),
        ("heartbeat", "probe up"),
        ("FLOWS_CSV", as_csv(WEB_FLOW)),
    ]
    return [
        make_message(
            offset, payload, topic, START + timedelta(minutes=30 * rng.randrange(70))
        )
        for offset, (topic, payload) in enumerate(topic_payloads)
    ]


def _make_edge_case_lines(flows: list[dict]) -> list[dict]:
    csv_lines = [text for text in map(as_csv, flows) if "\n" not in text]
    lines_by_file = {
        4: csv_lines[:5],
        11: csv_lines[5:] + _make_malformed_csv(),
        12: [],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate([",".join(WEB_FLOW), *lines], start=1)
    ][::-1]


def _make_edge_case_predictions(rng: random.Random) -> list[dict]:
    def make_binary_case(detector: str, label: int | None, score: float) -> tuple:
        return detector, label, [1 - score, score]

    cases = [
        *(
            make_binary_case("smooth", rng.choice([0, 1, None]), rng.random())
            for _ in range(90)
        ),
        *(
            make_binary_case("tied", rng.choice([0, 0, 1]), rng.randrange(3) / 2)
            for _ in range(90)
        ),
        *(make_binary_case("Tied", label, 0.25) for label in (0, 1, -1, 5)),
        *(make_binary_case("only_benign", 0, score) for score in (0.1, 0.9)),
        *(make_binary_case("only_attacks", 1, score) for score in (0.1, 0.9)),
        make_binary_case("unlabelled", None, 0.3),
        *(("families", rng.randrange(3), [0.1, 0.2, 0.1, 0.6]) for _ in range(9)),
        *(("families", rng.randrange(3), [0.1, 0.6, 0.1, 0.2]) for _ in range(9)),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "detector": detector,
            "scored_at": START + timedelta(hours=rng.randrange(72)),
            "label": label,
            "prediction": probability.index(max(probability)),
            "probability": probability,
            "raw_scores": [8 * p - 4 for p in probability],
        }
        for entry_id, (detector, label, probability) in enumerate(cases)
    ]
    return entries + entries[::10]
