"""A small synthetic fleet dataset covering data quality edge cases. All data, including malformed files, is made up."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from meterflow.forecasting.blending import MODELS
from meterflow.sources.tables import KW_COLUMNS, WEATHER_MEASURES
from tests.helpers import NAN

START_TS = datetime(2014, 10, 30)
TRAIN_CUTOFF = datetime(2011, 4, 30)


def _inject_missing(
    rng: random.Random, value: float, missing_rate: float = 0.004
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _make_timestamps(
    step_minutes: float, count: int, start: datetime = START_TS
) -> list[datetime]:
    return [start + index * timedelta(minutes=step_minutes) for index in range(count)]


def _make_homes() -> list[dict]:
    return [
        {"home_id": 1, "station_id": 10, "plan_start": datetime(2014, 11, 7, 12)},
        {
            "home_id": 2,
            "station_id": 10,
            "cutover_ts": START_TS.replace(hour=20),
            "plan_start": START_TS.replace(minute=17),
        },
        {
            "home_id": 3,
            "station_id": None,
            "cutover_ts": START_TS + timedelta(minutes=10),
        },
        {"home_id": 4, "station_id": 99, "plan_start": START_TS},
        {"home_id": 5, "station_id": 11, "plan_start": START_TS},
        {"home_id": -7, "station_id": 11},
    ]


def _make_meter_readings(rng: random.Random) -> list[dict]:
    timestamps_by_home = {
        1: [
            ts
            for ts in _make_timestamps(30, 560)
            if not datetime(2014, 11, 3, 5) <= ts < datetime(2014, 11, 3, 9)
        ],
        2: _make_timestamps(30, 41)
        + _make_timestamps(1, 200, START_TS + timedelta(hours=20, minutes=29)),
        3: _make_timestamps(7.301, 300)
        + [datetime(2014, 11, 8, 23, 59, 59, 999_999), datetime(2014, 11, 15)],
        5: _make_timestamps(60, 130),
        6: _make_timestamps(30, 8, datetime(2014, 3, 9, 0, 30)),
        -7: [START_TS],
        8: _make_timestamps(25, 9, datetime(1969, 12, 31, 22, 10)),
        9: _make_timestamps(30, 3),
    }
    rows = []
    for home_id, timestamps in timestamps_by_home.items():
        for ts in timestamps + rng.sample(timestamps, len(timestamps) // 12):
            load = 1.2 + math.sin(ts.hour / 24 * 2 * math.pi) + rng.gauss(0, 0.2)
            values = {
                name: _inject_missing(rng, round(load * rng.random(), 3))
                for name in KW_COLUMNS
            }
            values |= {
                "use_kw": _inject_missing(rng, round(load, 2), 0.02),
                "gen_kw": 0.0,
            }
            values |= {
                3: {"dryer_kw": None},
                5: {"use_kw": 0.1},
                8: {"use_kw": -0.4},
                9: {"use_kw": NAN},
            }.get(home_id, {})
            delay = timedelta(days=6 if rng.random() < 0.03 else 0, hours=5)
            rows.append(
                {
                    "home_id": home_id,
                    "ts": ts,
                    "received_at": max(ts, START_TS) + delay,
                    **values,
                }
            )
    rows.sort(key=lambda row: row["received_at"])
    return rng.sample(
        [{"reading_id": reading_id, **row} for reading_id, row in enumerate(rows, -3)],
        len(rows),
    )


def _make_weather_hours(rng: random.Random) -> list[dict]:
    start_epoch = int(
        (START_TS + timedelta(hours=5) - datetime(1970, 1, 1)).total_seconds()
    )
    station_hours = [(10, hour) for hour in range(-5, 290) if hour != 40] + [
        (11, hour) for hour in range(140)
    ]
    rows = []
    for station_id, hour in station_hours + rng.sample(station_hours, 20):
        measures = {
            name: _inject_missing(rng, round(rng.uniform(1, 60), 1), 0.0005)
            for name in WEATHER_MEASURES
        }
        measures |= {
            "wind_bearing": rng.randrange(360),
            "pressure": 0.0 if hour == 135 else rng.uniform(990, 1030),
        }
        epoch_seconds = start_epoch + 3600 * hour + rng.choice([0, 0, 1799])
        rows.append(
            {"station_id": station_id, "epoch_seconds": epoch_seconds, **measures}
        )
    return rows


def _make_load_forecasts(rng: random.Random) -> list[dict]:
    steps_by_forecast = {(1, model): range(1, 21) for model in MODELS}
    steps_by_forecast |= {
        (2, "ridge"): [
            step for step in range(1, 700) if not 30 <= step < 75 and step % 97
        ],
        (2, "Ridge"): range(1, 15),
        (2, "é/ß=%"): range(1, 11),
        (3, "lasso"): range(1, 40),
        (4, "none"): [*range(1, 13), 10**6, 10**7],
        (5, ""): [1, 2],
        (77, "stack"): [3, 4, 5],
    }
    load_levels = [-0.5, 0.0, 0.4, 0.4, 1.0, 1.0, 2.5]
    rows = [
        {
            "home_id": home_id,
            "model_name": model,
            "step_no": step,
            "prediction_kw": _inject_missing(
                rng, rng.choice([*load_levels, round(rng.uniform(0, 3), 3)]), 0.03
            ),
        }
        for (home_id, model), steps in steps_by_forecast.items()
        for step in steps
    ]
    return rows + rng.sample(rows, 60)


def _make_meter_files() -> list[dict]:
    bodies = [
        "\N{BYTE ORDER MARK}Date & Time,use [kW],gen [kW],Pump [kW],Pump _kW_,pump <kW]\r\n"
        "2014-10-30 00:00:00,9.5,0,1,2,3\r\n\r\n"
        "2014-11-20 00:30:00, 1.5 ,NaN,,+.5,1e-3\r\n"
        "2014-11-20 00:30:00,2.5,0,1.,2,-3E2\r\n"
        "2014-02-30 00:00:00,1,1,1,1,1\r\n"
        "2014-11-20 24:00:00,1,1,1,1,x\r\n"
        "2014-11-20 1:00:00,1,1,1,1,1\r\n"
        " 2014-11-20 01:00:00,1,1,1,1,1\r\n"
        "2014-11-20 01:30:00,1,1,1,1\r\n"
        "2014-11-20 02:00:00,1,1,1,1,1,1\r\n"
        "2014-11-20 02:30:00,1e999,1,1,1,1\r\n"
        "2014-11-20 03:00:00,Infinity,1,1,1,1\r\n"
        "2014-11-20 03:30:00,1d,1,1,1,1\r\n"
        "2014-11-20 04:00:00,nan,1,1,1,1\r\n"
        "2014-11-20 04:30:00,\t1,1,1,1,1\r\n"
        "Date & Time,use [kW],gen [kW],Pump [kW],Pump _kW_,pump <kW]\r\n"
        "2014-03-09 02:30:00,4,1,1,1,1",
        "Date & Time,Café no. 2 [kW],Generation [kW],Usage [kW],use [kW]\n2014-11-20 00:30:00,1,2,3,4\n"
        "2014-11-21 00:00:00,1,2,,4\n \n2014-11-21 00:30:00,1,2\r3,4,5\n2014-11-21 01:00:00,1,2,3,4\r",
        "Date & Time,Fridge [kW]\n2014-11-22 00:00:00,0.1\n",
        "Date & Time\n2014-11-22 00:00:00\n",
        "Date & Time,use [kW]\n\n",
        "\n2014-11-22 00:00:00\n",
        "",
        None,
    ]
    files = enumerate(bodies + bodies[:1], 100)
    return [
        {"file_id": file_id, "home_id": 1, "file_name": "a.csv", "body": body}
        for file_id, body in files
    ]


def _make_weather_files() -> list[dict]:
    measures = "1,2,0.5,10,1010.5,3,180,0.1,0,0"
    long_summary = 'a,""b"" ' * 3000
    lines = [
        "time,icon,summary",
        f"1388552400,sun,Clear,{measures},7",
        f'1404190800,wet,"Rain, ""heavy"" at 9°",{measures}, NaN ',
        "",
        f'0,,"",{measures},"7.5"',
        f'1388556000,sun,"Open,{measures},7',
        f"1388556000,sun,Clear, mild,{measures},7",
        f"13885560000,sun,Clear,{measures},7",
        f"-5,sun,Clear,{measures},7",
        f"1388556000,sun,Clear,{measures},ERR",
        f'1388559600,sun,"{long_summary}",{measures},',
    ]
    bodies = ["\n".join(lines), "\r\n".join(lines) + "\r\n", "", None]
    return [
        {"file_id": n, "station_id": 10, "file_name": "w.csv", "body": body}
        for n, body in enumerate(bodies)
    ]


def _make_forecast_files() -> list[dict]:
    long_body = "prediction\n" + "".join(
        f"{n / 8}\n" + "\n" * (n % 5 == 0) for n in range(60)
    )
    header = ",prediction,prediction"
    bom_body = f"\N{BYTE ORDER MARK}{header}\r\n0, 1.5 ,9\r\n1,NaN,9\r\n2,3\r\n{header}\r\n3,-2e0,9"
    bodies = [long_body, bom_body, "Prediction\n1\n", "prediction", "", None, long_body]
    return [
        {
            "file_id": n,
            "home_id": 2,
            "model_name": "é/ß=%"[:n],
            "file_name": "f.csv",
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def _make_power_meters() -> list[dict]:
    labels_by_building = {
        1: [
            None,
            None,
            " Dish Washer ",
            "dish washer",
            "MICROWAVE",
            None,
            "fridge",
            "CAFÉ MACHINE",
            "unread",
        ],
        2: ["dish washer", "kettle"],
        3: [None, "dish washer"],
        4: [None, "dish washer"],
        5: [None, "fridge"],
    }
    thresholds = [None, NAN, 50.0, 200.0]
    return [
        {
            "building_id": building_id,
            "meter_no": meter_no,
            "is_mains": label is None and meter_no < 3,
            "appliance": label,
            "on_threshold": thresholds[meter_no % 4],
        }
        for building_id, labels in labels_by_building.items()
        for meter_no, label in enumerate(labels, 1)
    ]


def _make_power_readings(rng: random.Random) -> list[dict]:
    unregistered_meter = {
        "building_id": 6,
        "meter_no": 1,
        "is_mains": False,
        "appliance": None,
    }
    rows = []
    for meter in [*_make_power_meters(), unregistered_meter]:
        building_id = meter["building_id"]
        label = (meter["appliance"] or "").strip().lower()
        ts = TRAIN_CUTOFF - timedelta(
            minutes={3: 90, 4: -5}.get(building_id, 150), seconds=rng.randrange(200)
        )
        while label != "unread" and ts < TRAIN_CUTOFF + timedelta(minutes=135):
            dishwasher_watts = 1200 * (ts.minute % 20 < 7)
            watts = rng.randrange(-3, 60) + (
                dishwasher_watts if meter["is_mains"] or label == "dish washer" else 0
            )
            meter_key = {"building_id": building_id, "meter_no": meter["meter_no"]}
            rows.append(meter_key | {"ts": ts, "watts": _inject_missing(rng, watts)})
            ts += timedelta(
                seconds=rng.choices(
                    [30, 41.5, 120, 120.000001, 900], [300, 100, 4, 1, 1]
                )[0]
            )
    return (
        rows
        + rng.sample(rows, 80)
        + [row | {"watts": 5.0} for row in rng.sample(rows, 20)]
    )


def _make_appliance_estimates(rng: random.Random) -> list[dict]:
    watts_by_meter = {
        (1, 3): [0, 9.9999995, 199, 1200, -4],
        (1, 5): [10, 9, 300],
        (2, 1): [0],
        (6, 1): [12, 3],
        (7, 7): [NAN],
    }
    rows = [
        {
            "building_id": building_id,
            "meter_no": meter_no,
            "ts": ts,
            "watts": _inject_missing(rng, rng.choice(choices), 0.05),
        }
        for (building_id, meter_no), choices in watts_by_meter.items()
        for ts in _make_timestamps(1, 150, TRAIN_CUTOFF + timedelta(seconds=20))
        if rng.random() < 0.85
    ]
    return rows + [row | {"watts": 30.0} for row in rng.sample(rows[:200], 15)]


def tables() -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "homes": _make_homes(),
        "meter_readings": _make_meter_readings(rng),
        "weather_hours": _make_weather_hours(rng),
        "load_forecasts": _make_load_forecasts(rng),
        "meter_files": _make_meter_files(),
        "weather_files": _make_weather_files(),
        "forecast_files": _make_forecast_files(),
        "power_meters": _make_power_meters(),
        "power_readings": _make_power_readings(rng),
        "appliance_estimates": _make_appliance_estimates(rng),
    }
