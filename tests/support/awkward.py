"""Generate a small dataset in which nearly every row is an edge case.

All pages, files and responses, including the deliberately corrupted ones, are synthetic. Values
are sampled from short lists so that ties, duplicates and key collisions are common.
"""

import hashlib
import itertools
import random
from datetime import datetime, timedelta

from tests.support.tables import append_rows, column_names, march_timestamp

_SITE_IDS = [1, 2, 3, 4, 5, 6, 7, 8, -9, 2**40]
_UNKNOWN_SITE_ID = 99

# Maps each file name to the href used for it on listing pages.
_FILE_NAME_TO_HREF = {
    "x.data.0.Current": "x.data.0.Current",
    "x.data.1.Earlier": "/elsewhere/x.data.1.Earlier",
    "look.tsv": "./look.tsv",
    "a.txt": "https://other.example/a.txt",
    "A.txt": "A&period;txt",
    "_manifest": "_manifest",
    ".keep": ".keep",
    "meta.json": "meta.json",
    "META.JSON": "META.JSON",
    "ré.txt.gz": "r&#xE9;.txt.gz",
    "q?a=1&b=2#top": "q?a=1&amp;b=2#top",
    "50%25 off:*.txt": "50%25 off:*.txt",
    "nested": "nested",
    "n" * 300: "n" * 300,
}
_FOLDERS = ["", "a/", "b/", "a/b/", "a/b/c/", "a/b/c/d/", "A/", "a//"]
_FOLDER_LINKS = [
    "../",
    "./",
    "a/",
    "b/",
    "c/",
    "d/",
    "A/",
    "a//",
    "./a/../b/",
    "/",
    "?o=/",
    "x:/",
]
_OTHER_MARKUP = [
    '<!-- <a href="hidden.txt"> -->',
    "<script>let a = '<a href=\"track.js\">';</script>",
    "<STYLE>a::after { content: '<a href=s.css>' }</STYLE>",
    '<link href="look.css"><area href="plan.png"><abbr href="no">',
    '<a name="top" data-href="preview">',
    "<img alt='<a href=\"alt.txt\">'>",
    '<a href="">',
    '<a href="..">',
    "1 < 2",
]
_FILE_CONTENTS = [b"", b"one", b"one", b"two", b"three\r\n"]
_FILE_CONTENTS += [b"\xff\xfe\x00", "é".encode(), b"\xed\xa0\x80"]

_SERIES_IDS = [
    "A",
    "A  ",
    " A",
    "a",
    "B",
    "C",
    "D\u00a0",
    "\U0001f600",
    "\uff21",
    "",
    "  ",
]
_YEARS = [2012, 2013, 2013, 2014, 2015, 2016, 2018, 2019, 2023, 2024]
_OUT_OF_RANGE_YEARS = [None, 0, -5, 999, 9999, 20150, 2**31 - 1, -(2**31)]
_PERIODS = [
    "Q01",
    "Q01 ",
    "Q02",
    "Q03",
    "Q04",
    "Q05",
    "M01",
    "M13",
    "q01",
    "",
    "Q01\u00a0",
]
_VALID_VALUES = ["9.5", "  100.25", "100.250", "-9", "-1.5", "+3", "0", "-0.0", "007"]
_VALID_VALUES += ["0.1", "0.2", "0.3"]
_INVALID_VALUES = [
    "",
    " ",
    "-",
    "(NA)",
    "NaN",
    "Infinity",
    "1,204.5",
    "1e3",
    ".5",
    "5.",
    "1d",
    "٣",
]

_JSON_FIELD_VALUES = {
    "ID Nation": [
        '"N1"',
        '"N1"',
        '"N1"',
        '"n1"',
        '"7"',
        "7",
        "7.5",
        '"7.5"',
        "true",
        "null",
        '""',
    ],
    "Nation": [
        '"Ring\\u00f8y"',
        '" a \\"b\\" "',
        '{"z":1,"a":[]}',
        '"{}"',
        "1.5",
        "null",
    ],
    "ID Year": ["2013", "2014", "2147483648", '"2015"', "2016.0", "-0", "[2017]"],
    "Year": [
        '"2013"',
        "2013",
        '"2014"',
        '"2016"',
        '"2018"',
        '"2018 "',
        '" 2019"',
        '"2014x"',
    ]
    + ['"20150"', '"02013"', "2015.0", '"2015.0"', '["2015"]', "null"],
    "Population": [
        "100",
        "110",
        "125",
        "-3",
        "0",
        "9223372036854775808",
        "1.0",
        "1e2",
        '"90"',
    ]
    + ["null", '""', "true", '{"Population":1}'],
    "Slug Nation": ['"ring"', "false"],
    "year": ['"2017"'],
    "Flags": ['["est"]', '{"k":1,"k":2}'],
}
_NON_OBJECT_JSON_VALUES = [
    "null",
    "1",
    '"text"',
    '[{"Year":"2013"}]',
    '"{\\"Year\\":\\"2013\\"}"',
]
_ENVELOPES = [
    '{"data":%s}',
    ' {"source":[{"data":[1]}],\n"data": %s}\n',
    '{"data":1,"data":%s}',
]
_INVALID_ENVELOPES = [
    '{"data":%s',
    '{"data":%s} x',
    '{"data":%s}]',
    '[{"data":%s}]',
    '{"Data":%s}',
]
_INVALID_ENVELOPES += [
    "{'data':%s}",
    '{"data":{"rows":%s}}',
    '{"data":"[]","x":%s}',
    "<html>%s</html>",
]
_INVALID_ENVELOPES += [
    '{"data":null,"x":%s}',
    '{"data":%s,"x":NaN}',
    '{"data":%s},{"data":[]}',
]

_HOT_KEYS = {
    "listing_pages": {"site_id": 1, "url": "https://files.example/pub/1/"},
    "file_downloads": {"site_id": 1, "url": "https://files.example/pub/1/a.txt"},
    "api_responses": {"site_id": 1},
    "object_events": {"site_id": 1, "object_key": "m/people.json"},
    "observations": {"series_id": "A", "year": 2014, "period": "Q01"},
}


def write(data_dir, seed=0, skewed=False):
    """Write all eight input tables, each in random row order and split into three files.

    If `skewed`, assign a third of the rows in each table that grows over time to one hot key.
    """
    generator = _EdgeCaseDataGenerator(seed)
    for table_name, rows in generator.tables().items():
        if skewed and table_name in _HOT_KEYS:
            rows = [
                _with_hot_key(table_name, row) if row[0] % 3 == 0 else row
                for row in rows
            ]
        generator.shuffle(rows)
        for part in range(3):
            append_rows(data_dir, table_name, rows[part::3])


def _with_hot_key(table_name, row):
    return tuple(
        {**dict(zip(column_names(table_name), row)), **_HOT_KEYS[table_name]}.values()
    )


def _base_url(site_id):
    return f"https://files.example/pub/{site_id % 3}/"


def _prefix(site_id):
    return ["m/", "m/", "", "raw//x-"][site_id % 4]


def _snapshot_key(site_id):
    return ["api/people.json", "m/people.json", "people.dat"][site_id % 3]


class _EdgeCaseDataGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self._ids = itertools.count(2**32 - 50)

    def tables(self):
        sites = [
            (
                s,
                _base_url(s),
                _prefix(s),
                f"{_prefix(s)}x.data.0.Current",
                "api",
                _snapshot_key(s),
            )
            for s in _SITE_IDS
        ]
        sites.append(
            (50, _base_url(50), "m/", "outside/x.data.0.Current", "api", "none.json")
        )
        return {
            "sites": sites,
            "listing_pages": self._listing_pages(),
            "file_downloads": self._file_downloads(),
            "api_responses": self._api_responses(),
            "stored_objects": self._stored_objects(),
            "object_events": self._with_copies(self._object_events()),
            "observations": self._with_copies(self._observations()),
            "population": self._population(),
        }

    def _site(self):
        return self.choice([*_SITE_IDS, 1, 1, 1, _UNKNOWN_SITE_ID])

    def _time(self):
        minute = self.choice([0, 0, 5, 10, 59])
        microsecond = self.choice([0, 0, 1])
        return march_timestamp(
            self.choice([6, 8, 9]), self.choice([0, 2, 23]), minute, 0, microsecond
        )

    def _answer(self, payload):
        status = self.choice([200] * 14 + [304, 399, 400, 503, None])
        return self._time(), status, self._rarely([None], payload, 0.04)

    def _rarely(self, alternatives, default, probability=0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def _with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 50

    def _page(self):
        links = self.choices([*_FILE_NAME_TO_HREF.values()], k=self.randrange(9))
        links += self.sample(_FOLDER_LINKS, 4)
        templates = [
            '<a href="%s">',
            "<A title='a > b' HREF = '%s'>x</A>",
            '<a\nid=f href="%s"/>',
        ]
        parts = [self.choice(templates) % link for link in links] + self.sample(
            _OTHER_MARKUP, 3
        )
        self.shuffle(parts)
        return "".join(parts) + self.choice(["", "<a href=a.txt>", '<a href="cut'])

    def _listing_pages(self):
        pages = [(self._site(), self._rarely(_FOLDERS, "", 0.7)) for _ in range(260)]
        return [
            (
                next(self._ids),
                site_id,
                _base_url(site_id) + folder,
                *self._answer(self._page()),
            )
            for site_id, folder in pages
        ]

    def _series_file(self):
        column_values = {
            "series_id  ": _SERIES_IDS,
            "year": [*map(str, _YEARS), " 2014", "0999", "20150", "n/a", ""],
            "Period": _PERIODS,
            "  VALUE": self._rarely(
                [_VALID_VALUES + _INVALID_VALUES], _VALID_VALUES, 0.6
            ),
            "footnote_codes": ["", "R", '"P'],
            "value": ["1", "-2147483648", "+2"],
            "count": [
                "1",
                self.choice(["2147483648", "9223372036854775808", " 1", " ", ""]),
            ],
        }
        columns = self.sample(sorted(column_values), self.choice([7, 7, 7, 6]))
        lines = [self.choice(["", "", "\n  \r\n"]) + "\t".join(columns)]
        for _ in range(self.choice([0, 12, 40, 40])):
            line = "\t".join(self.choice(column_values[column]) for column in columns)
            lines.append(
                self._rarely(["", "  ", "\t", line[:9], line + "\tx", *lines[:2]], line)
            )
        line_ending = self.choice(["\n", "\r\n"])
        content = (line_ending.join(lines) + self.choice(["", line_ending])).encode()
        return self._rarely(
            [b"", content.replace(b"B", b"B\xe9\xf0\x9f")], content, 0.25
        )

    def _content(self, name):
        if ".data." in name or name.endswith(".tsv"):
            return self._series_file()
        return self._rarely(_FILE_CONTENTS, b"edition %d" % self.randrange(60), 0.4)

    def _file_downloads(self):
        file_names = [*_FILE_NAME_TO_HREF, "x.data.0.Current", "a/a.txt", "", ".."]
        files = [(self._site(), self.choice(file_names)) for _ in range(1500)]
        return [
            (
                next(self._ids),
                site_id,
                _base_url(site_id) + name,
                *self._answer(self._content(name)),
            )
            for site_id, name in files
        ]

    def _records(self):
        def make_record():
            fields = self.sample(
                sorted(_JSON_FIELD_VALUES), self.choice([0, 6, 7, 8, 8, 8])
            )
            return "{%s}" % ", ".join(
                f'"{field}": {self.choice(_JSON_FIELD_VALUES[field])}'
                for field in fields
            )

        count = self.choice([0, 1, 12, 40, 40])
        return "[%s]" % ",\n".join(
            self._rarely(_NON_OBJECT_JSON_VALUES, make_record()) for _ in range(count)
        )

    def _api_responses(self):
        arrays = [self._records() for _ in range(12)]
        envelopes = _INVALID_ENVELOPES * 2 + _ENVELOPES * 30
        return [
            (
                next(self._ids),
                self._site(),
                *self._answer(envelope % self.choice(arrays)),
            )
            for envelope in envelopes
        ]

    def _stored_objects(self):
        objects = {}
        for site_id in [*_SITE_IDS[:-1], _UNKNOWN_SITE_ID]:
            file_names = ["x.data.0.Current", "nested/inner"]
            file_names += self.sample([*_FILE_NAME_TO_HREF, "", "..", "./a"], 9)
            for name in file_names[site_id == 2 :]:
                objects[site_id, _prefix(site_id) + name] = self._content(name)
            objects[site_id, self.choice(["../up", "/rooted", "other/writer"])] = b"one"
            array = self._records().encode()
            corrupt_payloads = [
                b"",
                array[:-1],
                array + b"]",
                b'{"a":%s}' % array,
                b'["\xff"]',
                b"null",
            ]
            objects[site_id, _snapshot_key(site_id)] = self._rarely(
                corrupt_payloads, array, 0.3
            )
        return [
            (*key, content, self.choice(["text/plain", None]), march_timestamp(1))
            for key, content in objects.items()
        ]

    def _object_events(self):
        event_names = ["ObjectCreated:Put"] * 5 + [
            "ObjectCreated:Copy",
            "ObjectRemoved:Delete",
        ]
        event_names += [
            "ObjectTagging:Put",
            "TestEvent",
            "objectcreated:Put",
            "ObjectCreated",
        ]
        digests = [hashlib.md5(content).hexdigest() for content in _FILE_CONTENTS[:4]]
        rows = []
        for _ in range(700):
            site_id = self._site()
            keys = [
                _prefix(site_id) + name
                for name in [*_FILE_NAME_TO_HREF, "x.data.0.Current", "x.jsonl"]
            ]
            key = self.choice([*keys, None, *[_snapshot_key(site_id)] * 6])
            size = self.choice([None, 0, 3, 2**33])
            md5 = self.choice([*digests, digests[1].upper(), None])
            rows.append(
                (
                    next(self._ids),
                    site_id,
                    self._time(),
                    self.choice(event_names),
                    key,
                    size,
                    md5,
                )
            )
        return rows

    def _observations(self):
        quarter_end = datetime(2023, 4, 1) - timedelta(microseconds=1)
        release_times = [
            quarter_end,
            datetime(2023, 4, 1),
            datetime(2023, 5, 2),
            march_timestamp(9, 2, 30),
        ]
        rows = [
            (
                self._rarely([None, "A\t"], self.choice(_SERIES_IDS)),
                self._rarely(_OUT_OF_RANGE_YEARS, self.choice(_YEARS)),
                self._rarely([None], self.choice(_PERIODS)),
                self._rarely(
                    [None, "5\n", *_INVALID_VALUES], self.choice(_VALID_VALUES), 0.25
                ),
            )
            for _ in range(1500)
        ]
        for series_index in range(25):
            for year, period in itertools.product(
                range(2017, 2025), ["Q01", "Q02", "Q03", "Q04"]
            ):
                baseline = str(10 + self.randrange(series_index + 1))
                value = self._rarely(["1000", "90", "30", "-"], baseline)
                rows += [(f"S{series_index}", year, period, value)] * (
                    self.random() < 0.9
                )
        rows += [
            ("EMPTY", 2014, "Q01", None),
            ("ONE", 2015, "Q01", "1"),
            (None, None, None, None),
        ]
        rows += [("FLAT", year, "Q01", "0.1") for year in range(2000, 2025)]
        footnotes = ["R ", " ", '"P']
        return [
            (
                next(self._ids),
                self._site(),
                self.choice(release_times),
                *row,
                self._rarely(footnotes, None),
            )
            for row in rows
        ]

    def _population(self):
        rows = [
            ("2012", 90),
            ("2013", 100),
            ("2014", 110),
            ("2014", 115),
            ("2014", 115),
        ]
        rows += [
            ("2015", None),
            ("2018 ", 150),
            (" 2019", 0),
            ("02023", 7),
            ("2024", 2**40),
        ]
        rows += [("20150", 120), ("2016.0", 1), ("+2016", 1), ("n/a", 5), (None, None)]
        rows += [("2020", 160), ("2021", 160), ("9" * 30, 1)]
        return [
            ("N1", "Ringøy", 2016, year, population, "ringøy")
            for year, population in rows
        ]
