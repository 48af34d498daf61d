"""Generate a synthetic delivery covering the edge cases the schemas allow. Malformed text is intentional."""

import random
from pathlib import Path

from tests.support import day, day_text, write_delivery
from wardstat.plans.protocol import CONDITION_FLAGS, LABS

_BAD_DATES = [
    None,
    "",
    "-1",
    "20210230",
    "2021-03-04",
    "2021034",
    "00000000",
    "20210601 ",
]
_BAD_VALUES = [
    None,
    "",
    ".",
    "-1",
    "-0",
    "<5",
    "1.234,5",
    "NaN",
    "1e400",
    "-1e400",
    "½",
    'a "b" | c',
]
_CENTERS = [
    "North",
    "North",
    " North\xa0",
    "South",
    "South\t",
    "Écija",
    "Écija",
    "Twice",
    "Silent",
]
_EDGE_CASE_CENTERS = [
    None,
    "",
    "north",
    "Écija",
    'O\'Neil, "St." \\ ${x}',
    "Untyped",
    "Two\nlines",
]

LOOKUP_TABLES = {
    "periods": [
        ("Ola 2", day(-400), day(-180)),
        ("Ola 3 invierno", day(-190), day(-50)),
        ("Ola 5", day(-49), day(150)),
        ("Ola 4", day(-49), day(20)),
        ("Ola 6", day(170), day(300)),
        ("Cierre", day(301), day(320)),
        ("Ola 7", day(400), day(321)),
    ],
    "center_types": [
        ("North General", "Hospital regional"),
        ("South", "Hospital comarcal"),
        ("Écija", "Hospital de especialidades"),
        ("Twice", "Hospital regional"),
        ("Twice", "Hospital comarcal"),
        ("Silent", "Hospital comarcal"),
        ("Untyped", None),
        ("Two\nlines", "Clinic"),
    ],
    "center_aliases": [("North General", "North"), ("North", "Elsewhere")],
    "center_provinces": [
        ("North", "Uplands"),
        ("Twice", "Uplands"),
        ("South ", "Coast"),
    ],
    "condition_groups": [
        (f"diagnosis {i}", flag) for i, flag in enumerate(CONDITION_FLAGS[1:])
    ]
    + [("diagnosis 13", "pmhx_other")],
    "analyte_names": [(f"test {i}", lab) for i, lab in enumerate(LABS[1:5] + LABS[-5:])]
    + [("test 9", "lab_bilirubin"), ("test 10", "lab_urea"), ("test 11 ", "lab_alt")],
}


def write_edge_case_delivery(
    output_dir: Path, n_patients: int = 500, seed: int = 0
) -> str:
    """Write the edge-case delivery. One skewed patient ID accounts for about a third of each event extract's rows."""
    rng = random.Random(seed)

    def maybe_corrupt(value, edge_case_values):
        return rng.choice(edge_case_values) if rng.random() < 0.06 else value

    def make_date(offset):
        return maybe_corrupt(day_text(offset), _BAD_DATES)

    tables = {
        name: [] for name in ("persons", "admissions", "conditions", "labs", "doses")
    }

    def add_admission(patient_id, admission_day, center):
        discharge_day = admission_day + rng.choice(
            [-1, 0, 1, 1, 3, 7, 12, rng.randrange(60)]
        )
        icu = maybe_corrupt(rng.randrange(2), [None])
        icu_days = rng.choice([None, 0.0, float("nan")])
        recorded_center = maybe_corrupt(center, _EDGE_CASE_CENTERS + _CENTERS)
        tables["admissions"].append(
            (
                patient_id,
                None,
                recorded_center,
                make_date(admission_day),
                make_date(discharge_day),
                icu,
                icu_days,
            )
        )

    def add_events(patient_id, admission_day, center):
        for _ in range(0 if center == "Silent" else rng.randrange(5)):
            description = maybe_corrupt(
                f"diagnosis {rng.randrange(15)}", [None, "Diagnosis 1", "diagnosis 1 "]
            )
            onset_date = make_date(admission_day + rng.choice([-4000, -1, 0, 1]))
            tables["conditions"].append(
                (patient_id, None, description, onset_date, "-1")
            )
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            tables["doses"].append(
                (
                    patient_id,
                    make_date(
                        admission_day - rng.choice([-9, 14, 15, 60, 180, 181, 250])
                    ),
                )
            )
        for day_offset in rng.sample(
            [-31, -30, -2, -1, 0, 0, 0, 1, 2, 3], rng.randrange(4)
        ):
            for _ in range(rng.randrange(1, 16)):
                analyte = maybe_corrupt(
                    f"test {rng.randrange(13)}", [None, "", " test 1", "TEST 1"]
                )
                value = maybe_corrupt(
                    f"{rng.lognormvariate(1, 1):.1f}".replace(".", ","), _BAD_VALUES
                )
                tables["labs"].append(
                    (patient_id, make_date(admission_day + day_offset), analyte, value)
                )

    patient_ids = [
        "hot",
        "NA",
        " padded ",
        'qu"ote',
        *(f"p{i}" for i in range(n_patients)),
    ]
    for patient_id in patient_ids:
        admission_day, center = rng.randrange(-220, 340), rng.choice(_CENTERS)
        if patient_id == "hot" or rng.random() < 0.96:
            death_date = make_date(
                admission_day + rng.choice([-500, -2, 0, 2, 9, 31, 33, 38, 200])
            )
            birth_date = make_date(-rng.randrange(-400, 36000))
            sex = maybe_corrupt(rng.randrange(2), [None])
            tables["persons"].append(
                (patient_id, birth_date, sex, None, rng.choice([death_date, "-1"]))
            )
        for admission_offset in rng.choice(
            [[0], [0], [0], [], [-50, 0], [-1, 0], [0, 0], [-49, -3, 0]]
        ):
            add_admission(patient_id, admission_day + admission_offset, center)
        add_events(patient_id, admission_day, center)
        if rng.random() < 0.5:
            add_admission("hot", admission_day, center)
            add_events("hot", admission_day, center)
    for name in ("admissions", "conditions", "labs", "doses"):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 20)
    return write_delivery(output_dir, **tables, **LOOKUP_TABLES)
