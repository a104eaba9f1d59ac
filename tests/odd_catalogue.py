"""A small catalogue of edge-case rows. All data, including the corrupted text, is synthetic."""

from datetime import UTC, datetime, timedelta

from tests.support import records

LARGE_ID = 2**62
DECOMPOSED_EMILE = "E\u0301mile Roy"
MESSY_TEXT = ' a "quoted", line\nbreak\r\n\\ '


def _timestamp_at_hour(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


_ARTISTS = records(
    "row_id artist_name movement painting_school birth_year death_year first_year last_year citizenship gender"
    " nationality birth_place",
    (
        -LARGE_ID,
        "Ana Ruiz",
        "Cubism",
        "Bauhaus,Zero",
        "1881.0",
        " 1950 ",
        "1900",
        "1940",
        "Spain",
        "female",
        "Spanish",
        "Vigo",
    ),
    (
        -5,
        "Émile Roy",
        "Kinetic art",
        "Zero, COBRA",
        "+1920.5",
        "n/a",
        "1940",
        "1990",
        " france ",
        "Male ",
        "French, Belgian",
    ),
    (0, "ana ruiz", "Dada", "Fluxus", "1700"),
    (
        4,
        "Li Wen",
        "",
        "Painting,p.120,www.Daguerreobase.org/x,Zero",
        "0",
        "0.4",
        "1700",
        "1650",
        "",
        "",
        ",",
        " vígo ",
    ),
    (
        5,
        "Noor Aziz",
        "Baroque ",
        "a,b,c,d,e,f,Seventh,bauhaus",
        "99999999999",
        "-12.5",
        "1941",
        "1941",
        "Spain",
    ),
    (
        6,
        None,
        "Nameless",
        "Zero,Zero,ZERO",
        "1",
        "2",
        "1800",
        "1899",
        "Peru",
        None,
        "Peruvian",
    ),
    (7, None, "Lost with the second null", "Lost School"),
    (
        8,
        "",
        "Unknown",
        "Unknown,,Émigré Club,a-b,a b,Emigre Circle",
        "2147483647.4",
        "2147483647.5",
        None,
        None,
        "Peru",
    ),
    (
        9,
        "Roy, Émile",
        "CUBÍSM",
        " Bauhaus",
        None,
        "1e3",
        "1.",
        ".5",
        "Spain",
        "male",
        "SPANISH,spanish",
    ),
    (10, "Emile Ray", "Dada, late", None, "1921"),
    (11, "Emile Rey", None, None, "1800"),
    (
        12,
        "Иван Петров",
        "Cubism",
        "ΣΧΟΛΗ,Bauhaus",
        "1850",
        "1900",
        "1870",
        "1900",
        "Spain",
        "male",
        "Russian",
        "Омск",
    ),
    (13, "Иван  Петрав", None, None, "1850"),
    (14, "Иван Петрол", None, None, "1851"),
    (
        15,
        " ",
        r"\N",
        r"\N",
        r"\N",
        None,
        None,
        None,
        MESSY_TEXT,
        r"\\N",
        "x" * 256,
        "🎨" * 255,
    ),
    (LARGE_ID // 2, "Zoe Last", "Op Art", "COBRA", "1950", "1940"),
)
_RELATIONS = {
    "Ana Ruiz": {
        "pupils": "emile roy, Li Wen,Ana Ruiz",
        "influenced_on": "Li Wen,,Nobody",
        "friends_and_coworkers": "Zoe Last",
    },
    "Émile Roy": {
        "teachers": "Ana Ruiz",
        "pupils": "Noor Aziz",
        "influenced_by": "Ana Ruiz,Li Wen",
    },
    "Li Wen": {
        "pupils": "Noor Aziz,Noor Aziz",
        "influenced_by": "ANA RUIZ",
        "influenced_on": "Ana Ruiz",
    },
    "ana ruiz": {"teachers": "Zoe Last"},
    "Emile Ray": {"pupils": "Emile Rey", "teachers": "Emile Rey"},
    "": {"pupils": "Noor Aziz", "friends_and_coworkers": "иван петров"},
    "Zoe Last": {"friends_and_coworkers": "Ana Ruiz, Noor Aziz"},
}

_GALLERY = records(
    "row_id artist_name style tags genre",
    (
        -LARGE_ID,
        "Ana Ruiz",
        "Cubism,Surrealism",
        "[river, Tower, boat, river]",
        "likeness",
    ),
    (-1, "emile roy", "Kinetic Art", "[]"),
    (2, "Nobody", "Unknown", None),
    (3, "Nobody", "Unknown", None),
    (4, "Nobody", "Unknown", ""),
    (5, None, None, "[café, cafe, o'clock]"),
    (6, "", ",,,Fourth", "[river, tower, boat]"),
    (7, "Ana Ruiz ", " Cubism , cubism", MESSY_TEXT, "y" * 300),
    (8, "Ruiz, Ana", "CUBISM,Cubísm", r"\N"),
    (9, "Ana Ruis", "Zen,Op Art,Surrealism,Cubism", "[river, tower]"),
    (10, "Иван Петро", "cubism,surrealism", "[river]"),
    (
        11,
        "",
        "Op Art,Zen,Gongbi",
        "[" + ", ".join(f"thing {n}" for n in range(40)) + "]",
    ),
    (12, "  ", "Only Padded , Zen"),
    (LARGE_ID, "Late Painter", "Surrealism", "[river, tower]"),
)
_ARCHIVE = records(
    "row_id author_name style date_year tag locations",
    (
        -LARGE_ID,
        "Ana Ruiz",
        "Surrealism",
        "c. 1925",
        "boat,river,tower,moon",
        "Vigo, VIGO,Paris",
    ),
    (1, DECOMPOSED_EMILE, "Op Art, Surrealism", "1961-1969", "river", ",Paris"),
    (2, "Li Wen", "Gongbi,Zen,Contemporary,Ukiyo-e", "0000", "", ""),
    (3, "Li Wen", "Zen,Zen", "1700", None, "Омск"),
    (4, "Ana Ruiz", "", "XX century", "Tower,BOAT,river"),
    (5, "Ana Ruiz", "Cubism,Zen", "no. 10423, 1887", "o'clock,${x}"),
    (6, "ИВАН ПЕТРОВ", "Zen", "c.1990", "river,tower"),
    (7, "Zoe Last", "Op Art", "1945", "river,tower"),
    (8, None, "Surrealism", "١٩٠٠", "river,tower", MESSY_TEXT),
    (9, "", "Zen", "3 May 0005"),
    *(
        (20 + n, "Ana Ruiz", "Surrealism", f"19{n}1", "o'clock,river,${x}")
        for n in range(6)
    ),
    (LARGE_ID, "Ana Ruiz", "Surrealism", "1901", "o'clock,river,${x}"),
)

_THIRTEEN_COMMAS = "," * 13
_LINES = [
    {"file_name": "delivery.csv", "line_no": line_no, "line_text": text}
    for line_no, text in enumerate(
        [
            "a header" + _THIRTEEN_COMMAS,
            _THIRTEEN_COMMAS,
            _THIRTEEN_COMMAS,
            None,
            "",
            " ",
            "a,b",
            _THIRTEEN_COMMAS + ",",
            '"',
            '"open' + _THIRTEEN_COMMAS,
            '"a"b' + _THIRTEEN_COMMAS,
            '"a" ' + _THIRTEEN_COMMAS,
            _THIRTEEN_COMMAS + '"a""',
            _THIRTEEN_COMMAS + '""""',
            r'"a, ""b""",\N,"\N", x ,5" high, "q",\,""' + "," * 6,
            '"two\nlines"' + _THIRTEEN_COMMAS + "end\n",
            '"' + 'long ""quote"", ' * 5000 + '"' + _THIRTEEN_COMMAS,
        ],
        start=1,
    )
]

_ARTIST_INSERTS = records(
    "seq entered_at artist_name movement painting_school birth_year gender",
    (
        30,
        _timestamp_at_hour(30),
        "Late Painter",
        "New Wave",
        "New School, bauhaus, NEW SCHOOL",
        0,
        "male",
    ),
    (
        30,
        _timestamp_at_hour(30),
        "Late Painter",
        "New Wave",
        "New School, bauhaus, NEW SCHOOL",
        0,
        "male",
    ),
    (-7, None, "Early Painter", "", ",Painting", 1990),
    (40, _timestamp_at_hour(40), "Same Time", "cubism", None, None, "female"),
    (50, _timestamp_at_hour(178), "LATE PAINTER", None, "a,b,c,d,e,f,g,h", None, ""),
    (51, _timestamp_at_hour(178) + timedelta(microseconds=1), "late painter"),
    (60, _timestamp_at_hour(60), "ANA RUIZ", "Unknown", "Second School", 1),
    (70, _timestamp_at_hour(70), None, " Cubism", ""),
    (80, _timestamp_at_hour(80), "", None, None),
    (90, datetime(1970, 1, 2, tzinfo=UTC), "Nobody"),
    (LARGE_ID, _timestamp_at_hour(1), None, None, None),
)
_PAINTING_INSERTS = records(
    "seq entered_at artist_name style date_year movement painting_school nationality tags",
    (
        10,
        _timestamp_at_hour(10),
        "Late Painter",
        "Surrealism, Brand New, brand new",
        "c. 1590",
        "Inferred",
        "Atelier, Zero",
        "Czech",
        "[a]",
    ),
    (
        20,
        _timestamp_at_hour(23.9999),
        "late painter",
        "",
        "0000",
        "Ignored",
        "Ignored School",
    ),
    (
        10,
        _timestamp_at_hour(10),
        "Late Painter",
        "Surrealism, Brand New, brand new",
        "c. 1590",
        "Inferred",
        "Atelier, Zero",
        "Czech",
        "[a]",
    ),
    (35, _timestamp_at_hour(30), "Late Painter", "Unknown", None),
    (
        40,
        _timestamp_at_hour(39.5),
        "same time",
        "Zen,,Fourth,x,Ukiyo-e",
        "1800",
        "Not Inferred",
    ),
    (41, None, "Early Painter", None, "undated"),
    (42, _timestamp_at_hour(24), None, None, None, "No Artist", "No School"),
    (43, _timestamp_at_hour(24), "", "Op Art", "1999"),
    (61, _timestamp_at_hour(59), "ana ruiz", "Cubism", "1500"),
    (
        62,
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
        "Nobody",
        "Zen",
        "0000",
        "",
        "",
    ),
    (-LARGE_ID, _timestamp_at_hour(2), DECOMPOSED_EMILE, "kinetic art", "2001"),
)

EDGE_CASE_TABLES = {
    "raw_artists": [
        {**artist, **_RELATIONS.get(artist["artist_name"], {})} for artist in _ARTISTS
    ],
    "gallery_paintings": _GALLERY[::-1],
    "archive_paintings": _ARCHIVE,
    "archive_lines": _LINES,
    "artist_inserts": _ARTIST_INSERTS,
    "painting_inserts": _PAINTING_INSERTS,
    "style_origins": records(
        "style_name origin_country",
        (" cubism ", " France "),
        ("Cubism", "Spain"),
        ("Surrealism", "FRANCE"),
        ("Zen", ""),
        ("Op Art", None),
        ("op art", "Britain"),
        (None, "Nowhere"),
        ("Gongbi", "China"),
        ("Brand New", "Peru"),
        ("\tKinetic Art", r"\N"),
    ),
    "movement_origins": records(
        "movement_name origin_country",
        ("Cubism", "France"),
        ("Baroque ", "Italy"),
        ("Unknown", "Unknown"),
        ("", "x"),
    ),
    "institution_origins": records(
        "institution_name origin_country",
        ("Bauhaus", "Germany"),
        ("Zero", "Germány"),
        (None, None),
        (None, "x"),
    ),
    "origin_changes": records(
        "change_id kind entry_name origin_country",
        (2, "style", " ZEN ", " Japan "),
        (1, "style", "Zen", "China"),
        (3, "movement", "cubísm", None),
        (3, "movement", "cubísm", None),
        (4, "institution", "Bauhaus", "Germany"),
        (5, "Style", "Gongbi", "x"),
        (6, "institution", None, "x"),
        (7, None, "Zen", "x"),
        (8, "institution", "COBRA", ""),
        (9, "style", "Nope", "x"),
    ),
}
