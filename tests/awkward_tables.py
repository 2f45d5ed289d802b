"""Small synthetic source tables with a high density of edge cases.

Values are sampled from small pools to produce duplicate keys and near-duplicate titles, and to exercise
every rule against every kind of missing or malformed value.
"""

import json
import random
from datetime import datetime, timedelta

from reelwright.schemas import LISTING_FIELDS
from reelwright.settings import EXCLUDED_PHRASES
from tests.support import write_tables

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
JOINER = "\N{ZERO WIDTH NON-JOINER}"
MISSING_VALUES = [None, "", " ", NBSP, "NAN", "nan", " nan ", "null", "None"]
ENGLISH_WORDS = [
    "the",
    "of",
    "night",
    "river",
    "glass",
    "king",
    "kingdom",
    "ash",
    "été",
    "🎬🎬",
    "100%",
    "a_b",
    "it's",
    "2",
]
PERSIAN_WORDS = [
    "شب",
    "رود",
    "شیشه",
    "شيشه",
    "کوه",
    "كوه",
    f"می{JOINER}رود",
    "۲",
    "2",
    "خانـه",
]
NUMERIC_STRINGS = [
    "7.5",
    "1994.0",
    " 2030.9 ",
    "1899",
    "1,234",
    "12d",
    "Infinity",
    "-3",
    "+4",
    ".5",
    "0",
    *MISSING_VALUES,
]
TITLE_TYPES = [
    "movie",
    "movie",
    "tvMovie",
    "tvSeries",
    "tvSeries",
    "tvMiniSeries",
    "tvEpisode",
    "short",
    None,
]
START_TIME = datetime(2025, 3, 1)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.uids = [f"u{number}" for number in range(220)] + [
            "U1",
            "007",
            "7",
            "",
            "NAN",
            " u2",
        ]
        self.series = self.uids[:25]
        self.digits = [f"{number * 37:07d}" for number in range(1, 110)] + ["12345678"]
        self.english = [self.phrase(ENGLISH_WORDS) for _ in range(70)]
        self.persian = [self.phrase(PERSIAN_WORDS) for _ in range(50)]

    def mostly(self, default, *alternatives, share: float = 0.8):
        return default if self.random.random() < share else self.pick(alternatives)

    def phrase(self, vocabulary: list[str]) -> str:
        return " ".join(
            self.random.sample(vocabulary, self.pick([1, 2, 3, 3, 4, 4, 5, 6, 9]))
        )

    def title(self, pool: list[str]) -> str | None:
        text = self.pick(pool)
        shuffled = " ".join(self.random.sample(text.split(), len(text.split())))
        variants = [
            text.upper(),
            f"{NBSP}{text}\t",
            text.replace(" ", EM_SPACE),
            shuffled,
            text[:3] + "x" + text[4:],
        ]
        return self.mostly(self.mostly(text, *variants, share=0.55), *MISSING_VALUES)

    def time(self) -> datetime:
        return START_TIME + timedelta(
            days=self.random.randrange(12),
            microseconds=self.pick([0, 0, 1, 3_599_999_999]),
        )

    def link(self) -> str | None:
        digits = self.pick(self.digits)
        base = "https://www.titles.example/title/tt"
        variants = [
            base,
            f"{base}{digits}?ref=x",
            f"{base}{int(digits)}",
            f"{base} {digits} /",
            f"{base}0/",
            f"{base}NAN",
        ]
        return self.mostly(
            f"{base}{digits}/",
            *variants,
            f"http://x.example/title/tt{digits}",
            "",
            *[None] * 8,
            share=0.4,
        )

    def listing(self) -> dict:
        role = self.pick(["movie", "movie", "parent", "episode", "episode"])
        parent_id = self.pick([*self.series, "gone"])
        excluded_title = " ".join(self.random.sample(EXCLUDED_PHRASES, 2))
        return {
            "uid": self.mostly(
                self.pick(self.series if role == "parent" else self.uids),
                None,
                share=0.96,
            ),
            "title": self.mostly(self.title(self.persian), excluded_title, share=0.95),
            "title_en": self.mostly(self.title(self.english), None),
            "type": self.mostly(
                "movie" if role == "movie" else "serie",
                "Movie",
                "trailer",
                "",
                None,
                share=0.9,
            ),
            "serial_is_parent": self.mostly(
                "yes" if role == "parent" else "no", "Yes", "yes", None, share=0.9
            ),
            "serial_parent_id": self.mostly(
                parent_id, None, share=0.9 if role == "episode" else 0.3
            ),
            "serial_episode": self.pick([None, -1, 0, 1, 1, 2, 2, 3, 5, 2**31 - 1]),
            "serial_season": self.pick([None, 1, 1, 2]),
            "genre": self.pick(
                ["مستند", "درام", "درام", " کمدی ", "کمدی, درام", "", None]
            ),
            "country": self.pick(["ایران", "ايران", None]),
            "imdb_url": self.link(),
            "cover_image_url": self.pick(
                ["https://img.example/1.jpg", *MISSING_VALUES]
            ),
            "background_image_url": self.pick(["#2.jpg", None]),
            "plot": self.pick(
                [
                    'a, "b" \\"',
                    "one\ntwo\r\nthree",
                    "ends in \\",
                    '"',
                    self.phrase(PERSIAN_WORDS),
                    *MISSING_VALUES,
                ]
            ),
        }

    def csv_record(self, listing: dict) -> str:
        def format_field(value) -> str:
            text = self.pick(["", "NAN"]) if value is None else str(value)
            text += self.pick(["", ".0"]) if isinstance(value, int) else ""
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if set(text) & set(',"\r\n') else self.mostly(text, quoted)

        text = ",".join(format_field(listing[name]) for name in LISTING_FIELDS)
        # Deliberately corrupt some records.
        return self.mostly(
            text,
            text[: len(text) // 2],
            text + ",x",
            text + "\n",
            'a"' + text,
            "",
            share=0.93,
        )

    def revised(self, listing: dict) -> dict:
        return self.mostly(
            listing, {**listing, "title_en": self.title(self.english)}, self.listing()
        )

    def drops(self) -> list[dict]:
        listings = [
            {**self.listing(), "serial_episode": self.pick([None, 1, 7])}
            for _ in range(70)
        ]
        files = [
            ("z.csv", 1),
            ("m.CSV", 2),
            ("z.csv", 3),
            ("a.csv", 4),
            ("b.csv", 4),
            ("c.csv.tmp", 5),
        ]
        return [
            {
                "file_name": name,
                "modified_at": START_TIME + timedelta(days=day),
                "csv_text": text,
            }
            for name, day in files
            for text in [
                ",".join(LISTING_FIELDS),
                *[self.csv_record(self.revised(listing)) for listing in listings],
            ]
        ]

    def entry(self, digits: str) -> dict:
        return {
            "id": f"tt{digits}",
            "type": self.pick(TITLE_TYPES),
            "primary_title": self.title(self.english),
            "original_title": self.title(self.english),
            "start_year": self.pick([None, 0, 1899, 1900, 1999, 2030, 2031]),
            "end_year": self.pick([None, 2001]),
            "rating": self.mostly(
                {"aggregate_rating": self.pick([None, 0.0, 7.5]), "vote_count": 2**40},
                None,
            ),
            "primary_image": self.mostly(
                {
                    "url": self.pick(["p.jpg", *MISSING_VALUES]),
                    "width": 4,
                    "height": None,
                },
                None,
            ),
        }

    def document(self) -> dict:
        def sample_struct_array(name_field: str, key_field: str) -> list | None:
            return self.pick(
                [
                    None,
                    [],
                    [None],
                    [
                        {name_field: "Ann", key_field: None},
                        None,
                        {name_field: None, key_field: "k1"},
                    ],
                ]
            )

        entry = self.entry(self.pick(self.digits))
        return {
            **entry,
            "id": self.mostly(entry["id"], None, share=0.95),
            "genres": self.pick(
                [None, [], [None], ["null"], ["", ""], ["Drama", None, "Drama"]]
            ),
            "plot": self.pick(["A plot.", *MISSING_VALUES]),
            **{
                field: sample_struct_array("display_name", "id")
                for field in ("directors", "writers", "stars")
            },
            **{
                field: sample_struct_array("name", "code")
                for field in ("origin_countries", "spoken_languages")
            },
            "interests": sample_struct_array("name", "id"),
        }

    def record(self) -> dict:
        digits = self.pick(self.digits)
        id_variants = [
            digits,
            f"{digits}.0",
            f"tt{digits}",
            f" +{digits}",
            "-5",
            "0",
            "0.7",
            *MISSING_VALUES,
        ]
        text_columns = [
            "release_data",
            "cover",
            "backdrop",
            "plot",
            "plot_fa",
            "mpaa",
            "series_years",
            "access_type",
        ]
        return {
            "imdb_id": self.mostly(str(int(digits)), *id_variants, share=0.4),
            "tmdb_id": self.mostly(str(self.random.randrange(260)), *MISSING_VALUES),
            **{
                name: self.title(self.mostly(self.english, self.persian))
                for name in ("title", "title_en")
            },
            **{name: self.title(self.persian) for name in ("title_fa", "title_enfa")},
            **{
                name: self.pick(NUMERIC_STRINGS)
                for name in ("year", "rate", "vote_count", "duration", "price")
            },
            **{
                name: self.mostly(" text ", *MISSING_VALUES, share=0.5)
                for name in text_columns
            },
            **{
                name: self.mostly(self.time().date().isoformat(), *MISSING_VALUES)
                for name in ("created_at", "updated_at")
            },
            "movie_status_id": self.mostly(1, 2, None),
            "movie_type_id": self.pick([1, 1, 2, 2, 0, 3, None]),
        }

    def body(self, service: str) -> dict:
        if service == "title":
            return _to_camel_case_keys(self.document())
        if service == "search":
            hits = [
                _to_camel_case_keys(self.entry(self.pick(self.digits)))
                for _ in range(self.pick([0, 3, 25]))
            ]
            return self.pick(
                [
                    {"titles": hits},
                    {"results": hits},
                    {"results": self.pick([[], None]), "titles": hits},
                ]
            )
        values = {
            "content_id": 2**33,
            "imdb_id": "007",
            "title": "été",
            "year": 1999,
            "rate": 7,
            "extra": True,
        }
        names = self.random.choices(list(values), k=self.random.randrange(7))
        row = [
            f"{values[name]}{index}" if name == "title" else values[name]
            for index, name in enumerate(names)
        ]
        columns = [self.mostly({"name": name}, {}, {"name": None}) for name in names]
        rows = [row, row[:-1], [*row, "surplus"], [], [None] * len(row)]
        return self.mostly(
            {"data": {"rows": rows, "cols": columns}},
            {"data": {"rows": rows}},
            {"data": {}},
            {},
        )

    def responses(self) -> list[dict]:
        rows = []
        for response_no in range(180):
            service = self.pick(["title", "search", "dataset"])
            status = self.mostly(200, 299, 300, 404, 429, None)
            text = json.dumps(self.body(service), ensure_ascii=self.pick([True, False]))
            request_by_service = {
                "title": f"tt{self.pick(self.digits)}",
                "dataset": self.pick(self.persian),
            }
            rows.append(
                {
                    "response_no": response_no,
                    "service": service,
                    "request": request_by_service.get(
                        service, self.title(self.english) or ""
                    ),
                    "content_type": (
                        self.pick(["movie", "series", None])
                        if service == "search"
                        else None
                    ),
                    "received_at": self.time(),
                    "http_status": status,
                    "elapsed_ms": status and self.random.randrange(900),
                    # Deliberately corrupt some response bodies.
                    "body": self.mostly(
                        text,
                        f" {text}\n",
                        text[:-1],
                        f"[{text}]",
                        text + text,
                        "<html>",
                        "",
                        None,
                    ),
                }
            )
        return rows + self.random.sample(rows, 25)


def _to_camel_case_keys(value):
    if isinstance(value, list):
        return [_to_camel_case_keys(item) for item in value]
    if not isinstance(value, dict):
        return value
    return {
        name[0] + name.title().replace("_", "")[1:]: _to_camel_case_keys(item)
        for name, item in value.items()
    }


def write_edge_case_tables(output_dir, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    pick, mostly = generator.pick, generator.mostly
    translation_templates = [
        "{}",
        'Translation: Title:  "{}" ',
        "Title: Translation: {}",
        f"{NBSP}Here's the translation:{{}}",
        '"',
    ]
    return write_tables(
        output_dir,
        provider_catalog=[
            {
                **generator.listing(),
                "row_no": row_no,
                "listed_at": mostly(generator.time(), None),
            }
            for row_no in generator.random.sample(range(5000), 420)
        ],
        catalog_drops=generator.drops(),
        import_ledger=[
            {
                "uri": pick([*generator.uids[15:70], None]),
                "imported_at": mostly(generator.time(), None),
            }
            for _ in range(90)
        ],
        excluded_uids=[{"uid": uid} for uid in ["u3", "u90", "u90", "U91", None]],
        excluded_parents=[{"parent_id": uid} for uid in ["u4", "u4", "U5", None]],
        id_corrections=[
            {"uid": mostly(uid, uid.upper(), None), "correct_imdb": generator.link()}
            for uid in generator.random.choices(generator.uids[:110], k=70)
        ],
        title_translations=[
            {
                "title": generator.title(generator.persian) or "",
                "content_type": pick(["movie", "series"]),
                "raw_translation": mostly(
                    pick(translation_templates).format(pick(generator.english)),
                    None,
                    "",
                ),
                "translated_at": generator.time(),
            }
            for _ in range(110)
        ],
        title_index=[
            {
                **generator.entry(digits),
                "parent_id": mostly(f"tt{pick(generator.digits)}", None),
            }
            for digits in generator.digits[5:]
        ],
        title_details=[
            {**generator.document(), "fetched_at": generator.time()} for _ in range(100)
        ],
        content_db=[generator.record() for _ in range(150)],
        service_responses=generator.responses(),
        second_catalog=[
            {
                "title": generator.title(generator.english),
                "type": pick(["Movie", "TV Show", "movie", "1", None]),
                "rating": pick([None, -1.0, 0.0, 7.5]),
                "audience": pick(["kids", "adult", None]),
            }
            for _ in range(60)
        ],
    )
