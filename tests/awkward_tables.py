"""A small set of all input tables, full of edge cases. Every value, file and card here is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np

from foldwise.functions.features import FEATURES
from foldwise.sources.schemas import BASE_MODELS

START_TIME = datetime(2025, 3, 3, 22)
ROUGH_HEADER = ",".join(FEATURES)
PLAIN_HEADER = ",".join(f"feat_{index:02d}" for index in range(16))


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def make_feature_rows(
    rng: np.random.Generator, n_rows: int, positive_share: float = 0.15, **overrides
) -> list[dict]:
    """Generate rows with nulls, NaNs, ties, a heavy tail, a shifted mean and a column that is about one-third zeros."""
    rows = []
    for _ in range(n_rows):
        label = int(rng.random() < positive_share)
        row = dict(zip(FEATURES, rng.normal(size=16).round(4).tolist()))
        row["f01"] = row["f00"] + round(rng.normal(0, 0.5), 4)
        row["f02"] = float(round(row["f02"]))
        row["f03"] = rng.choice([0.0, -0.0]) if rng.random() < 0.35 else row["f03"]
        row["f09"] = round(rng.standard_t(2), 4)
        row["f10"] = 90 + 40 * row["f10"]
        row["f12"] *= 1 + 1.5 * label
        for feature, missing_value in (("f11", None), ("f15", np.nan), ("f12", None)):
            if rng.random() < (0.03 if feature == "f12" else 0.3 + 0.4 * label):
                row[feature] = missing_value
        rows.append(row | {"label": label} | overrides)
    return rows


def _make_modelling_tables(rng: np.random.Generator) -> dict[str, list[dict]]:
    train = make_feature_rows(rng, 420, f05=2.5, f06=None)
    train = [
        row | {"row_id": 3 * index - 20} for index, row in enumerate(train + train[:15])
    ]
    exam = [
        row | {"row_id": index, "received_at": at(index % 50)}
        for index, row in enumerate(make_feature_rows(rng, 60, f07=None))
    ]
    datasets = {
        "00000": make_feature_rows(rng, 100, f04=None),
        "00001": make_feature_rows(rng, 100, f05=0.25, f13=np.nan),
        "01000": make_feature_rows(rng, 120),
        "01111": make_feature_rows(rng, 260, f14=None),
        "10000": make_feature_rows(rng, 30, positive_share=0),
        "10001": make_feature_rows(rng, 3),
        "11111": make_feature_rows(rng, 1, f00=None),
    }
    family = [
        row
        | {
            "dataset_id": dataset_id,
            "row_no": index + len(rows) // 100,
            "loaded_at": at(index % 60),
        }
        for dataset_id, rows in datasets.items()
        for index, row in enumerate(rows)
    ]

    def sample_score(label: int) -> float:
        """Sample a score on the threshold grid, at its bounds, or one ULP away from a threshold."""
        grid_score = (
            round(np.clip(rng.normal(0.2 + 0.35 * label, 0.25), 0, 1) * 200) / 200
        )
        return float(
            np.nextafter(grid_score, rng.choice([0.0, grid_score, grid_score, 1.0]))
        )

    oof_labels = [{"row_id": row["row_id"], "y": row["label"]} for row in train] + [
        {"row_id": 9000, "y": 1}
    ]
    base_oof = [
        row | {model: sample_score(row["y"]) for model in BASE_MODELS} | {"mlp": 0.01}
        for row in oof_labels[4:]
    ]
    extra_oof = [
        row | {"tab": sample_score(row["y"]), "y": row["y"] ^ (index % 90 == 9)}
        for index, row in enumerate(oof_labels[:-6])
    ]
    exam_scores = [
        {
            "row_id": index,
            "scored_at": at(70 - index),
            "tab": None if index % 9 == 0 else sample_score(0),
        }
        | {
            model: [sample_score(index % 2), 0.96, 0.01, 0.03][max(index % 8 - 4, 0)]
            for model in BASE_MODELS
        }
        for index in range(3, 64)
    ]
    candidate_oof = [
        {"run_id": run_id, "row_id": row["row_id"], "scores": scores}
        for index, row in enumerate(oof_labels)
        for run_id, scores in {
            "two columns": [sample_score(row["y"]), sample_score(0)],
            "leaky": [0.1 + 0.8 * row["y"]],
            "it's constant": [0.5],
            "holds/nan": [sample_score(0), np.nan if index == 50 else 0.2],
            "007": [np.nan] if index < 20 else None,
        }.items()
        if scores
    ]
    return {
        "train_rows": train,
        "exam_rows": exam,
        "family_rows": family,
        "base_oof": base_oof,
        "extra_oof": extra_oof,
        "exam_scores": exam_scores + exam_scores[:7],
        "candidate_oof": candidate_oof,
    }


def make_csv_line(first_field: str = "1.5", *extra_fields: str) -> str:
    return ",".join([first_field, *(str(index) for index in range(15)), *extra_fields])


def _make_download_files() -> list[dict]:
    cells = [
        "-2e-3",
        "+.5",
        "7.",
        "",
        "NaN",
        "nan",
        " 1",
        '"1"',
        "1e",
        "0x1F",
        "1d",
        "Infinity",
        "٣",
    ]
    labelled_lines = [
        make_csv_line(cell, str(index % 2)) for index, cell in enumerate(cells)
    ]
    labelled_lines += [
        make_csv_line("1", "2"),
        make_csv_line("1", ""),
        make_csv_line(),
        make_csv_line("1", "0", "0"),
        f"{ROUGH_HEADER},label",
        labelled_lines[0],
    ]
    files = {
        "a/rough_data_11000.csv": f"\n\r\n{ROUGH_HEADER},label\r\n\r\n"
        + "\r\n".join(labelled_lines),
        "a/rough_data_11000 (1).csv": f"{ROUGH_HEADER},label\n{make_csv_line('9', '1')}\n",
        "a/plain_exam_00010 (1).csv": f"{PLAIN_HEADER}\n{make_csv_line()}\n\n{make_csv_line()[:20]}",
        "a/plain_data_00010.csv": f"{ROUGH_HEADER},label\n{make_csv_line('1', '0')}\n",
        "a/plain_data_00010 (1).csv": f"{PLAIN_HEADER},target\n{make_csv_line('1', '0')}\n",
        "b/plain_data_11001.csv": f"{PLAIN_HEADER},target\n{make_csv_line('1', '0')}\n{make_csv_line('-3', '1')}\n",
        "b/rough_exam_00000.csv": ROUGH_HEADER,
        "b/rough_exam_00001.csv": "",
        "b/rough_exam_00010.csv": f"{ROUGH_HEADER}\n{make_csv_line()}\n".replace(
            ",", ";"
        ),
        "b/rough_exam_00011.csv": f"{ROUGH_HEADER},label\n{make_csv_line('1', '0')}\n",
    }
    invalid_paths = [
        "b/rough_exam_00100.CSV",
        "b/rough_exam_00102.csv",
        "b/rough_exam_00100 (2).csv",
        "b/rough_exam_00100.csv\n",
    ]
    files |= dict.fromkeys(invalid_paths, f"{ROUGH_HEADER}\n{make_csv_line()}\n")
    return [
        {"file_path": path, "file_text": text, "fetched_at": at(-index)}
        for index, (path, text) in enumerate(files.items())
    ]


def make_metrics_json(
    deltas: list[float], candidate_mean: float = 0.68, **extra_fields
) -> str:
    return json.dumps(
        {
            "baseline_mean": 0.67,
            "candidate_mean": candidate_mean,
            "fold_deltas": deltas,
            **extra_fields,
        }
    )


POSITIVE_FOLD_DELTAS = [0.011, 0.012, 0.009, 0.01, 0.013]

# The metric files that produce each outcome.
FILES_BY_OUTCOME = {
    "K": {
        "dev_metrics.json": make_metrics_json(POSITIVE_FOLD_DELTAS),
        "conf_metrics.json": make_metrics_json(POSITIVE_FOLD_DELTAS * 9 + [-0.04] * 5),
    },
    "T": {
        "dev_metrics.json": make_metrics_json(POSITIVE_FOLD_DELTAS),
        "conf_metrics.json": make_metrics_json(POSITIVE_FOLD_DELTAS * 10, 0.71),
    },
    "R": {"dev_metrics.json": make_metrics_json([0, 0, 0, 0, 0], oof_corr_max=0.5)},
    "C": {
        "dev_metrics.json": make_metrics_json(POSITIVE_FOLD_DELTAS),
        "conf_metrics.json": make_metrics_json([0.03] * 44 + [-0.041] * 6),
    },
    "D": {
        "dev_metrics.json": make_metrics_json(
            [0.02, -0.02, 0.01, -0.01, 0.001], oof_corr_max=0.79
        )
    },
    "S": {
        "dev_metrics.json": make_metrics_json(
            [0.02, -0.02, 0.01, -0.01, 0.001], oof_corr_max=0.8
        )
    },
    "E": {
        "dev_metrics.json": make_metrics_json(POSITIVE_FOLD_DELTAS)[:-1],
        "stdout.log": "stopped",
    },
    "L": {
        "dev_metrics.json": make_metrics_json(POSITIVE_FOLD_DELTAS, 0.77),
        "conf_metrics.json": "",
    },
    "N": {"stdout.log": "nothing else was saved"},
}


def _make_run_files() -> list[dict]:
    def make_file_record(
        workspace_id: int, run_id: str | None, name: str, text: str, hour: int = 0
    ) -> dict:
        return {
            "workspace_id": workspace_id,
            "run_id": run_id,
            "file_name": name,
            "file_text": text,
            "written_at": at(hour),
        }

    def make_proposals_json(*ids: str) -> str:
        return json.dumps(
            {
                "proposals": [
                    {"id": name, "priority": index, "type": "variant"}
                    for index, name in enumerate(ids)
                ]
            }
        )

    outcome_sequences = ["RKCDSEK", "RTK", "KLK", "REENENK", "RRRRCCEEK", "RRRRRRK" * 4]
    files = [
        make_file_record(
            workspace_id, f"20250304_00{step:02d}00_try_{step}", name, text
        )
        for workspace_id, outcomes in enumerate(outcome_sequences)
        for step, outcome in enumerate(outcomes)
        for name, text in FILES_BY_OUTCOME[outcome].items()
    ]
    first_run, second_run, third_run = (
        f"20250304_00{step:02d}00_try_{step}" for step in range(3)
    )
    leaderboard = (
        "# Earlier\n\n| Run | Idea | a | b | c | d | Verdict |\n|---|---|---|---|---|---|---|\n"
        "| 20250301_000000_old | first | +0.0100 | 0.001 | +0.0500 | 0.001 | REJECT |\r\n"
        "| 20250301_000000_old |  second  | +0.0100 | 0.001 | +0.0500 | 0.001 | KEEP | 12s |\n"
        "| 20250302_000000_tie | same gain | -0.01 | 0.001 | 0.05 | 0.002 | KEEP |\n"
        f"| {first_run} | outdated | +0.0100 | 0.001 | — | — | FOLLOW-UP |"
    )
    config = json.dumps(
        {
            "experiment_type": "variant",
            "hypothesis_short": " Δ" + "x" * 37 + " cut here",
            "timeout_s": 60,
        }
    )
    files += [
        make_file_record(
            0,
            first_run,
            "dev_metrics.json",
            make_metrics_json(POSITIVE_FOLD_DELTAS),
            hour=-1,
        ),
        make_file_record(
            0,
            third_run,
            "conf_metrics.json",
            make_metrics_json(POSITIVE_FOLD_DELTAS * 10) + " trailing",
            hour=1,
        ),
        make_file_record(1, first_run, "dev_metrics.json", "", hour=2),
        make_file_record(0, second_run, "config.json", config),
        make_file_record(
            0,
            second_run,
            "fold_scores.csv",
            "fold,f1_baseline,f1_candidate,delta\r\n1,0.6,0.612,+0.012\r\n0,0.5,0.511,+0.011\r\n",
        ),
        make_file_record(
            0,
            first_run,
            "fold_scores.csv",
            "fold,f1_baseline,f1_candidate,delta\n0,0.5,0.5,0\n",
        ),
        make_file_record(
            0,
            second_run,
            "oof_correlation.csv",
            "col,pearson_r\nxgb,-0.99\nrf,0.5\ncat,0.5",
        ),
        make_file_record(
            0,
            second_run,
            "proposals.json",
            make_proposals_json("new", "queued", "New", "tried", "new", "other"),
        ),
        make_file_record(
            0, first_run, "proposals.json", make_proposals_json("other", "plain", "one")
        ),
        make_file_record(
            0, third_run, "proposals.json", make_proposals_json("lost")[:-3]
        ),
        make_file_record(
            5, first_run, "proposals.json", make_proposals_json("stateless")
        ),
        make_file_record(0, None, "LEADERBOARD.md", leaderboard),
        make_file_record(7, None, "LEADERBOARD.md", leaderboard),
        make_file_record(
            0,
            None,
            "tuned_params.json",
            '{"a.b": {"depth": 3, "Rate": null}, "b": {"x": 1e-3}, "c": {}, "oof_f1": {"a.b": 0.6}}',
        ),
        make_file_record(1, None, "tuned_params.json", '{"a": {"depth": 3}}'),
        make_file_record(1, None, "tuned_params.json", '{"a": {"depth": 4}', hour=1),
    ]
    return files + files[:5]


def _make_controller_states() -> list[dict]:
    decision_by_outcome = {
        "K": "KEEP",
        "R": "REJECT",
        "E": "ERROR",
        "I": "INFRASTRUCTURE_ERROR",
        "S": "SAFETY_BLOCKED",
    }
    run_ids = [
        "20250301_000000_tried",
        "plain",
        "just_one",
        "20250301_000000_with_more_parts",
    ]

    def make_state(
        workspace_id: int,
        outcomes: str,
        hours: float = 1,
        stop_reason=None,
        needs_review=False,
        queue=(),
    ) -> dict:
        history = [
            {"run_id": run_ids[index % 4], "decision": decision_by_outcome[outcome]}
            | (
                {
                    "experiment_type": "variant",
                    "runtime_s": 2.5,
                    "delta_dev": index / 100,
                    "reason": "why",
                }
                if index % 3
                else {}
            )
            for index, outcome in enumerate(outcomes)
        ]
        queue_entries = [
            {"id": name, "priority": index} for index, name in enumerate(queue)
        ]
        timestamps = {"start_time": START_TIME, "saved_at": at(hours)}
        return timestamps | dict(
            workspace_id=workspace_id,
            stop_reason=stop_reason,
            needs_review=needs_review,
            history=history,
            queue=queue_entries,
        )

    return [
        make_state(0, "KRSKREIEI", stop_reason="", queue=["queued", "queued", "later"]),
        make_state(1, "", hours=9),
        make_state(2, "R", hours=6),
        make_state(3, "EEIEEE"),
        make_state(4, "KRRRRSREER"),
        make_state(10, "RK" * 11),
        make_state(11, "II", needs_review=True),
        make_state(12, "K", stop_reason="by hand"),
    ]


def _make_card_tables() -> dict[str, list[dict]]:
    def make_cards_json(*fronts: str) -> str:
        return json.dumps(
            [
                {"front": front, "back": f"back {index}", "page": 1}
                for index, front in enumerate(fronts)
            ]
        )

    pushes = [
        (
            "A",
            5,
            make_cards_json(
                "new",
                "known",
                "new",
                "New",
                "new ",
                "",
                "café",
                "café",
                "null",
                '"quoted"',
            ),
        ),
        ("A", 1, make_cards_json("early", "new")),
        ("A", 1, make_cards_json("early")),
        ("a", 1, make_cards_json("known")),
        (None, 2, make_cards_json("x")),
        ("Default", 3, make_cards_json("x", "y")),
        ("Empty", 3, " [ ] "),
    ]
    invalid_payloads = [
        make_cards_json("cut")[:-1],
        make_cards_json("tail") + "]",
        make_cards_json("a") + "," + make_cards_json("b"),
        make_cards_json("object")[1:-1],
        "",
        "null",
        "[null]",
        "[1]",
    ]
    invalid_payloads += [
        '[{"front": 1, "back": "b"}]',
        '[{"front": "f", "back": null}]',
        '[{"front": "f"}]',
        "[{'front': 'f', 'back': 'b'}]",
    ]
    invalid_payloads += [
        '[{"Front": "f", "back": "b"}]',
        '[{"front": {"a": 1}, "back": "b"}]',
        '[[{"front": "f", "back": "b"}]]',
    ]
    pushes += [("Broken", 0, text) for text in invalid_payloads]
    push_records = [
        {"push_id": push_id, "deck": deck, "pushed_at": at(hour), "cards_json": text}
        for push_id, (deck, hour, text) in enumerate(pushes)
    ]
    notes = [
        (7, "A", "known", "second", []),
        (3, "A", "known", "first", None),
        (9, "B", "new", "other deck", ["old"]),
    ]
    return {
        "card_pushes": push_records + push_records[:2] + push_records[-1:],
        "deck_notes": [
            dict(zip(("note_id", "deck", "front", "back", "tags"), note))
            for note in notes
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the records of every input table, keyed by table name."""
    other_tables = {
        "download_files": _make_download_files(),
        "run_files": _make_run_files(),
        "controller_states": _make_controller_states(),
    }
    return (
        _make_modelling_tables(np.random.default_rng(1))
        | other_tables
        | _make_card_tables()
    )
