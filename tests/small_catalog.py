"""A synthetic catalog small enough to verify by hand, with all the lookup data the jobs need."""

from datetime import datetime

from tests.support import write_tables

BASE_DATE = datetime(2025, 5, 1)


def link(imdb_id: str) -> str:
    return f"https://www.titles.example/title/tt{imdb_id}/"


def movie(uid: str, title: str, title_en: str | None = None, **overrides) -> dict:
    return {
        "uid": uid,
        "title": title,
        "title_en": title_en,
        "type": "movie",
        "serial_is_parent": "no",
        **overrides,
    }


def series(uid: str, title: str, title_en: str | None = None, **overrides) -> dict:
    return {
        "uid": uid,
        "title": title,
        "title_en": title_en,
        "type": "serie",
        "serial_is_parent": "yes",
        **overrides,
    }


def episode(uid: str, parent_id: str, number: int) -> dict:
    return series(
        uid,
        f"قسمت {number}",
        serial_is_parent="no",
        serial_parent_id=parent_id,
        serial_episode=number,
    )


def document(imdb_id: str, title: str, title_type: str = "movie") -> dict:
    return {
        "id": f"tt{imdb_id}",
        "primary_title": title,
        "type": title_type,
        "start_year": 1999,
    }


CATALOG = [
    movie("m1", "شب", "Night", imdb_url=link("0000001")),
    movie("m2", "رود آبی"),
    movie("m3", "کوه", "Mountain", imdb_url=link("0000099")),
    movie("m4", "قدیمی", "Imported Before"),
    movie("m5", "شب - پشت صحنه"),
    movie("m6", "ایران ما", genre="مستند", country="ایران"),
    series("s2", "خانه", "Glass House", imdb_url=link("0000003")),
    episode("e1", "s2", 1),
    episode("e2", "s2", 2),
    series("s1", "باد", "Wind"),
    episode("e3", "s1", 1),
]
DOCUMENTS = [
    document("0000001", "Night"),
    document("0000003", "Glass House", "tvSeries"),
]
INDEX_ENTRIES = [
    *DOCUMENTS,
    document("0000002", "The Blue River"),
    document("0000004", "Wind", "tvMiniSeries"),
]
TRANSLATION = {
    "title": "رود آبی",
    "content_type": "movie",
    "raw_translation": 'Title: "Blue River"',
}


def write_small_catalog(tables_dir, **overrides: list[dict]) -> str:
    tables = {
        "provider_catalog": CATALOG,
        "import_ledger": [{"uri": "m4", "imported_at": BASE_DATE}, {"uri": "s2"}],
        "title_index": INDEX_ENTRIES,
        "title_details": [{**row, "fetched_at": BASE_DATE} for row in DOCUMENTS],
        "title_translations": [{**TRANSLATION, "translated_at": BASE_DATE}],
        "content_db": [
            {"title_fa": title, "imdb_id": imdb_id, "movie_status_id": 1}
            for title, imdb_id in [("خانه", "77.0"), ("خانه ۲", "78"), ("باد", "79")]
        ],
        "second_catalog": [
            {"title": "A", "type": "Movie", "rating": 4.0, "audience": "adult"},
            {"title": "B", "type": "TV Show", "rating": 9.0, "audience": "kids"},
            {"title": "C", "type": "1"},
        ],
    }
    return write_tables(tables_dir, **{**tables, **overrides})
