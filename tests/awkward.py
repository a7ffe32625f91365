"""Synthetic tables sampled from small pools of edge-case values to force ties and key collisions.

The data satisfies only the constraints the exports guarantee: required columns are non-null,
primary keys are unique, and log entries with the same sequence number are exact duplicates.
"""

import json
import random
from datetime import datetime

from tests import builders as make
from tests.builders import at, to_epoch_seconds

LOCATION_IDS = ["a", "A", "b", "c", "d", "e", "é", "", "quiet"]
CITY_NAMES = ["Orla", "ORLA", "Órla", "Orla ", "Σίλα", "σιλα", "Vex", "", "Mute"]
USER_IDS = ["u1", "u2", "U2", "u3", "u4", "u5", "u6", "u7", ""]
USER_NAMES = [
    "kim",
    "KIM",
    "kím",
    "kim ",
    "lee",
    "LÉE",
    "max",
    "noa",
    "oli",
    "pia",
    "rae",
    "",
]
POLLUTANTS = [
    make.pollutant("p1", "PM2.5", 35),
    make.pollutant("p0", "pm2.5"),
    make.pollutant("p2", "PM10", 75),
    make.pollutant("p3", "NO2", -1),
    make.pollutant("p4", "NO₂", 40),
    make.pollutant("p5", "Ozone", 100),
    make.pollutant("p6", "PM2.5 ", 10),
    make.pollutant("pol-aqi", "aqi", 100),
]
LEVELS = [
    0,
    -1,
    -0.2,
    12,
    12.01,
    20.2,
    25,
    30,
    35,
    35.01,
    48.2,
    54,
    100,
    100.01,
    99999999.99,
]

# The last timestamp falls in the DST gap of time zones that spring forward on that date.
TIMES = [
    at(0),
    at(microseconds=1),
    at(-0.25),
    at(-0.25, microseconds=-1),
    at(-1),
    at(-24),
    at(-24, microseconds=1),
    at(-48),
    at(-72, seconds=-1.5),
    at(30),
    datetime(2025, 3, 9, 2, 30),
]
SUBMITTED_LEVELS = [
    *["40", "36.005", "7.5", "120", "0", "007.10", "-0.004", "99999999.994"] * 3,
    *[
        "-0.005",
        "99999999.995",
        "1e2",
        " 5",
        "5\n",
        ".5",
        "5.",
        "",
        "９",
        "9" * 50,
        None,
    ],
]
COMPONENTS = [
    "pm2_5",
    "pm10",
    "pm_10",
    "no2",
    "ozone",
    "aqi",
    "PM2_5",
    "pm_2_5",
    "nh3",
    "index",
]
COMPONENT_VALUES = [
    *[
        0,
        -1,
        20.2,
        35,
        35.004,
        35.005,
        48.2,
        90.5,
        "80.25",
        -2.345,
        1e-7,
        5e7,
        1e8,
        4294967295,
    ],
    *[None, "", "n/a", True, [1], {"v": 1}],
]

# Response bodies that are deliberately malformed or do not match the expected schema.
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "{}",
    "<html>down</html>",
    '{"list":[]}',
    '{"list":null}',
    '{"list":{"dt":1}}',
    '{"list":"[1]"}',
    '{"list":[null]}',
    '{"list":[3]}',
    '{"list":[{"dt":1743465600}]}',
    '{"list":[{"dt":1743465600,"components":[1]}]}',
    '{"list":[{"dt":"1743465600","components":{"pm10":1}}]}',
    '{"list":[{"dt":1743465600.5,"components":{"pm10":1}}]}',
    '{"list":[{"dt":1743465600,"components":{"pm10":1}}]',
    '{"list":[{"dt":1743465600,"components":{"pm10":1}}]} trailing',
    "{'list':[{'dt':1743465600,'components':{'pm10':1}}]}",
    '[{"list":[{"dt":1743465600,"components":{"pm10":1}}]}]',
]


def generate_edge_case_tables(seed):
    """Generate rows for every exported table, deterministically for a given seed.

    Even seeds omit the AQI pollutant and commit the ``clear_alerts`` change.
    """
    gen = _RandomRowGenerator(seed)
    subscription_keys = {
        (gen.choice([*USER_IDS, "ghost"]), gen.choice([*LOCATION_IDS, "lost"]))
        for _ in range(20)
    }
    clear_alerts = make.change(401, "clear_alerts", None, committed=seed % 2 == 0)
    return {
        "pollutants": POLLUTANTS if seed % 2 else POLLUTANTS[:-1],
        "locations": [
            gen.location(location_id, city)
            for location_id, city in zip(LOCATION_IDS, CITY_NAMES)
        ],
        "app_users": [
            gen.user(user_id) for user_id in [*USER_IDS, "idle1", "idle2", "idle3"]
        ],
        "recommendations": [make.advice(f"r{n}", gen.substance()) for n in range(5)],
        "subscriptions": [
            make.subscription_row(*key, gen.time()) for key in sorted(subscription_keys)
        ],
        "readings": [gen.reading(n) for n in range(400)],
        "alerts": [gen.alert(f"a{n}") for n in range(220)],
        "limit_history": [gen.limit_change(n) for n in range(30)],
        "payloads": gen.log(gen.response, 160, step=2**40),
        "api_requests": gen.log(gen.request, 500, step=9973),
        "change_feed": [*gen.log(gen.change, 400, step=2), clear_alerts],
        "flat_records": gen.log(gen.flat_record, 40, step=1),
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, common_values, *edge_cases):
        return self.choice(edge_cases if self.random() < 0.12 else common_values)

    def place(self):
        return self.mostly(LOCATION_IDS[:-1], None, "lost")

    def person(self):
        return self.mostly(USER_IDS, None, "ghost")

    def substance(self):
        return self.mostly([row["pollutant_id"] for row in POLLUTANTS], None, "p9")

    def time(self):
        return self.mostly(TIMES, None)

    def handle(self):
        return self.mostly(
            [*USER_NAMES, *"abcdefghijklmnop"], None, "x" * 101, "😀" * 100
        )

    def log(self, make_entry, count, step):
        entries = [make_entry((n - 3) * step) for n in range(count)]
        entries += self.choices(entries, k=count // 5)
        self.shuffle(entries)
        return entries

    def location(self, location_id, city):
        latitude = self.mostly([0, 0.1, 0.3, 90], 91)
        longitude = self.choice([179.9, -179.95, 180])
        return make.location(
            location_id, city, self.choice(["", " ", "Up", "up"]), latitude, longitude
        )

    def user(self, user_id):
        name_and_email = self.choice(USER_NAMES), self.choice(USER_NAMES)
        full_name = self.choice([None, "", " ", "Full"])
        update_rate = self.choice([None, 0, 60])
        return make.user(
            user_id, *name_and_email, full_name=full_name, update_rate=update_rate
        )

    def reading(self, index):
        reading_id = self.choice(["r", "R", "r-field-", "xr-field"]) + str(index)
        dimensions = self.time(), self.place(), self.substance()
        return make.reading(
            reading_id, self.choice(LEVELS), *dimensions, self.choice(TIMES)
        )

    def alert(self, alert_id):
        rec_id = self.mostly(["r0", "r1", "r2"], None, "r9")
        sensor_id = self.mostly([None, "", "s" * 100], "s" * 101)
        dimensions = self.time(), self.place(), self.substance()
        return make.alert(alert_id, self.person(), *dimensions, rec_id, sensor_id)

    def limit_change(self, index):
        return {
            "change_id": index * 7 % 30,
            "pollutant_id": self.substance() or "p1",
            "safe_threshold": make.level(self.choice([None, 12, 35, 100])),
            "valid_from": self.time(),
        }

    def response(self, fetch_seq):
        keys = self.sample(COMPONENTS, self.randrange(7))
        observation = {
            "main": self.choice([{"aqi": 3}, {"aqi": 0}, {"aqi": None}, {}, None, 5]),
            "components": {key: self.choice(COMPONENT_VALUES) for key in keys},
            "dt": to_epoch_seconds(self.choice(TIMES)),
        }
        extra_observations = self.choice(
            [[], [], [{"dt": 1, "components": {"pm10": 1}}], [7, {"dt": "x"}]]
        )
        payload = json.dumps(
            {"list": [observation, *extra_observations]}, indent=self.choice([None, 1])
        )
        return make.response(
            fetch_seq,
            self.choice(BAD_BODIES) if self.random() < 0.35 else payload,
            self.mostly(LOCATION_IDS[:5], "lost"),
            self.mostly([200], None, 401, 503),
            self.choice(["manual", "scheduled"]),
            run_id=self.randrange(12),
        )

    def request(self, request_id):
        routes = ["subscribe", "unsubscribe"] * 2 + [
            "view",
            "signup",
            "login",
            "sync_now",
        ]
        id_fields = {"user_id": self.person(), "location_id": self.place()}
        account_fields = {"user_name": self.handle(), "email": self.handle()}
        return make.request(
            request_id, self.choice(routes), **id_fields, **account_fields
        )

    def change(self, change_seq):
        row_ids = {
            "reading": [f"new{change_seq}"] * 6 + ["r1", "R2", "twice"],
            "alert": [f"new{change_seq}"] * 6
            + [f"a{self.randrange(220)}", "a1", "twice"],
            "user": [
                *USER_IDS[:3],
                "idle1",
                "idle2",
                "idle3",
                "new1",
                "new2",
                "new3",
                "ghost",
            ],
            "rate": [*USER_IDS[:4], "idle1", "idle2", "new1", "new2"],
            "location": [*LOCATION_IDS, "lost"],
            "pollutant": ["p1", "p9", "p8"],
            "recommendation": ["r0", "r4", "r9"],
            "alerts": [None],
        }
        ops = [
            "insert_reading",
            "upsert_reading",
            "insert_alert",
            "upsert_user",
            "set_rate",
        ] * 3
        ops += [
            f"delete_{target}" for target in row_ids if target not in ("rate", "alerts")
        ]
        op = self.choice(ops)
        value = self.choice(SUBMITTED_LEVELS)
        structs = {
            "reading": make.submitted_reading(
                value, self.time(), self.place(), self.substance()
            ),
            "alert": self.alert(None),
            "account": {
                **self.user(""),
                "user_name": self.handle(),
                "email": self.handle(),
            },
        }
        return make.change(
            change_seq,
            op,
            self.mostly(row_ids[op.partition("_")[2]], None, "i" * 37),
            batch=self.randrange(150),
            committed=self.choice([True, True, True, True, False, None]),
            omitted=self.choice(
                [None, [], [None], ["reading_time", "created_at", "update_rate"]]
            ),
            **{
                name: self.mostly([struct], struct, None)
                for name, struct in structs.items()
            },
        )

    def flat_record(self, _):
        values_by_column = {
            "user_id": "uvw",
            "user_name": ["kim", "kim", "Kim"],
            "user_email": "k",
            "location_id": "abc",
            "location_name": ["Orla", "Orla", "Órla"],
            "reading_id": "0123456789",
            "reading_value": [make.level(1), make.level(2)],
            "pollutant_id": "pq",
            "pollutant_name": ["CO"],
            "alert_id": [None, None, None, "x", "y"],
            "alert_sensor_id": [None, None, "s"],
        }
        return {
            column: self.mostly(values, None)
            for column, values in values_by_column.items()
        }
