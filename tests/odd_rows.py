"""Generate a synthetic extract of edge-case rows, many of them deliberately malformed.

The data covers nulls, blanks, duplicates, ties, Unicode, long strings and invalid values. Each feed
also has one hot key that accounts for about a third of its records.
"""

import csv
import io
from random import Random

from tests.builders import KEV_HEADER, cve, day, make_kev_record, score, parse_utc

BAD_IDS = [
    None,
    "",
    "  ",
    "CVE-2026-0001\n",
    "CVE_2026_0700",
    "CVE-26-1",
    "CVE-２０２６-0701",
    "n/a",
]
VENDORS = [
    None,
    "",
    " Acme ",
    "ACME",
    "Globex",
    "Glo-bex",
    "Globax",
    "Ｚ𝒜",
    "Ｚｚ",
    "!!",
    "O'Hara",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    'a "quote", a\\b',
    "one\n\n#two",
    "é𝒜ｚ",
    "word " * 3000,
]
BAD_DATES = [
    None,
    "",
    "2026-02-30",
    " 2026-01-03",
    "2026-1-4",
    "2026-01-05T10:00",
    "1/6/2026",
]
FLAGS = [None, "", "Known", " KNOWN ", "Unknown", "Yes", "no"]
CWES = [None, "", "CWE-1", " CWE-2 ,CWE-1,,CWE-2\t", "CWE-3, cwe-1, CWE-1", ", ,"]
BAD_SCORES = [None, "", "high", "0,5", "NaN", "-Infinity", "1.00001", "-0.1"]
EDGE_SCORES = ["0", "-0", "1", " 0.5 ", ".3", "4.3E-4", "0.96105", "0.1", "0.00001"]
DUMP_DAYS = [-20, -10, -9, 0, 1, 2, 5, 12, 17, 18, 24, 31]


def _random_id(rng: Random, hot_key: int, key_pool: range) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(BAD_IDS)
    cve_id = cve(hot_key if rng.random() < 0.35 else rng.choice(key_pool))
    return rng.choice([cve_id, cve_id, f" {cve_id.lower()} ", cve_id.replace("-", "‑")])


def _random_date(rng: Random, *boundary_dates: str) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([*BAD_DATES, *boundary_dates])
    return day(rng.randint(-40, 45)).isoformat()


def _random_score(rng: Random) -> str | None:
    return rng.choice(
        [rng.choice(BAD_SCORES), rng.choice(EDGE_SCORES)]
        + [f"{rng.random():.5f}", f"{rng.random():.1f}", "0.70000"]
    )


def _random_catalog_fields(rng: Random) -> dict:
    mentions = [
        cve(rng.randint(1, 60)).lower() for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return {
        "vendorproject": rng.choice(VENDORS),
        "product": rng.choice(TEXTS[:4]),
        "vulnerabilityname": rng.choice(TEXTS[:-1]),
        "dateadded": _random_date(rng),
        "shortdescription": rng.choice(TEXTS),
        "requiredaction": rng.choice(TEXTS[:-1]),
        "duedate": _random_date(rng, "0001-01-01", "1582-10-10", "9999-12-31"),
        "knownransomwarecampaignuse": rng.choice(FLAGS),
        "forensictriage": rng.choice(FLAGS),
        "notes": "see" + ";".join(mentions) if mentions else None,
        "cwes": rng.choice(CWES),
    }


def _make_catalog_records(rng: Random) -> list[dict]:
    # Each ID alternates among a few variants, so the data includes unchanged and reverted entries.
    variants: dict[tuple, dict] = {}
    records = []
    for dump_day, row_count in [(-20, 80), (1, 80), (2, 6), (12, 80), (24, 80)]:
        for _ in range(row_count):
            cve_id = _random_id(rng, 1, range(2, 45))
            fields = variants.setdefault(
                (cve_id, rng.randint(0, 1)), _random_catalog_fields(rng)
            )
            name = f"kev/{dump_day}{rng.choice(['', ' (2)'])}.csv"
            records.append(
                make_kev_record(cve_id, dump_day, **fields, source_file=name)
            )
    reingested = [
        {**record, "ingested_at": parse_utc("2026-01-30")}
        for record in records[160:170]
    ]
    return records + records[::15] + reingested


def _make_score_records(rng: Random) -> list[dict]:
    records = []
    for dump_day in DUMP_DAYS:
        for _ in range(12 if dump_day == 5 else 90):
            fields = {
                "percentile": _random_score(rng),
                "model_version": rng.choice(
                    [None, *["v1" if dump_day < 12 else "v2"] * 9]
                ),
            }
            if rng.random() < 0.05:
                fields["score_date"] = rng.choice(BAD_DATES)
            if rng.random() < 0.1:
                fields |= {
                    "source_file": "epss/late.csv",
                    "file_modified_at": parse_utc("2026-02-01"),
                }
            cve_id = _random_id(rng, 2, range(8, 70))
            records.append(score(cve_id, dump_day, _random_score(rng), **fields))
    return records + records[::20] + [score(cve(3), 1, 0.9, score_date=None)]


def _make_csv_lines(header: str, records: list[dict], rng: Random) -> list[str]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    for record in records:
        fields = [
            record.get(name.lower(), rng.choice(["", " x"]))
            for name in header.split(",")
        ]
        writer.writerow(rng.choice([fields] * 8 + [fields[:2], [*fields, "surplus"]]))
        buffer.write(rng.choice([""] * 9 + ["\n"]))
    return [header, *buffer.getvalue().split("\n")[:-1]]


def _make_landing_files(rng: Random) -> dict[str, tuple[int, list[str]]]:
    def make_catalog_lines(header: str) -> list[str]:
        ids = (_random_id(rng, 1, range(30, 60)) for _ in range(25))
        return _make_csv_lines(
            header, [{"cveid": i, **_random_catalog_fields(rng)} for i in ids], rng
        )

    def make_score_lines(header: str = "cve,epss,percentile") -> list[str]:
        ids = (_random_id(rng, 2, range(20, 80)) for _ in range(40))
        records = [
            {
                "cve": cve_id,
                "epss": _random_score(rng),
                "percentile": _random_score(rng),
            }
            for cve_id in ids
            if "\n" not in (cve_id or "")
        ]
        return _make_csv_lines(header, records, rng)

    def make_preamble(score_day: int) -> str:
        return f"#model_version:v3,score_date:{day(score_day)}T23:30:00-0500"

    return {
        "kev/full.csv": (35, make_catalog_lines(KEV_HEADER)),
        "kev/old [1] 100%+.csv": (
            3,
            make_catalog_lines(KEV_HEADER.replace("forensicTriage,", "")),
        ),
        "kev/shuffled.csv": (
            35,
            ["", *make_catalog_lines("Extra,DATEADDED,cveID,notes,vendorProject,more")],
        ),
        "kev/header only.csv": (33, [KEV_HEADER]),
        "kev/empty.csv": (33, []),
        "kev/zipped.csv.gz": (35, make_catalog_lines(KEV_HEADER)),
        "kev/_hidden.csv": (35, make_catalog_lines(KEV_HEADER)),
        "kev/year=2025/nested.csv": (35, make_catalog_lines(KEV_HEADER)),
        "epss/new.csv.gz": (35, [make_preamble(35), *make_score_lines()]),
        "epss/late.csv.bak": (
            36,
            [
                make_preamble(2),
                *make_score_lines("Percentile,cve,other,EPSS"),
                make_preamble(1),
            ],
        ),
        "epss/reissued.csv": (
            34,
            ["#a remark", make_preamble(31), "", *make_score_lines("cve,epss")],
        ),
        "epss/undated.csv": (35, make_score_lines()),
        "epss/no version.csv": (
            30,
            ["#model_version:,score_date:2026-02-30", *make_score_lines()],
        ),
        "epss/comment only.csv": (30, [make_preamble(30)]),
        "epss/empty.csv.gz": (30, []),
        "epss/.hidden.csv": (35, [make_preamble(36), *make_score_lines()]),
        "readme.txt": (1, ["not a dump"]),
    }


def _make_fixes(rng: Random) -> list[tuple]:
    target_ids = [*BAD_IDS, *BAD_IDS, *map(cve, range(1, 45))]
    new_ids = [None, None, cve(1), cve(900), cve(900).lower(), "", "still bad"]
    fixes = [
        (fix_id, target_id, rng.choice(new_ids), rng.choice([None, _random_date(rng)]))
        + (parse_utc(rng.choice(["2026-02-01", "2026-02-02"])),)
        for fix_id, target_id in enumerate(target_ids)
    ]
    return fixes + fixes[::7]


def make_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    landing_files = _make_landing_files(rng)
    lines = [
        (name, 3 * line_number, line)
        for name, (_, content) in landing_files.items()
        for line_number, line in enumerate(content)
    ]
    rng.shuffle(lines)
    return {
        "kev_raw": _make_catalog_records(rng),
        "epss_raw": _make_score_records(rng),
        "kev_fixes": _make_fixes(rng),
        "landing_files": [
            (name, parse_utc(f"{day(dump_day)}T09:00"))
            for name, (dump_day, _) in landing_files.items()
        ],
        "landing_lines": [*lines, ("kev/unlisted.csv", 1, KEV_HEADER)],
    }
