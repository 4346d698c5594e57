"""Generate small tables that satisfy the data contracts while covering as many edge cases as possible.

All data is synthetic, including the malformed response bodies and sign-in pages. Values are sampled
from small pools so that duplicates, ties, collisions and boundary cases are common.
"""

import json
from datetime import timedelta
from random import Random
from urllib.parse import quote

from gleanery import schemas
from gleanery.vocabulary import STATUSES
from tests.support import BASE_TIMESTAMP

BASE_URL = "https://grove.example"
STUDY_DOWNLOAD_URL = (
    "https://services.ksd.example/catalogue/download?lang=en&study_language=en"
)
SIZE_LIMIT_BYTES = 524288000
MISSING = object()

TEXTS = [
    "",
    " ",
    "\xa0padded\t",
    'a "quote", a \\',
    "line\r\nbreak\r",
    "Ääni 😀",
    "a;b ; ;c",
    "null",
    '["x"]',
]
WORDS = "field notes of the interviews äänet 2019 rural life study".split()
TERMS = [
    "field notes",
    "Field-Notes",
    "of the",
    "ÄÄNET",
    "2019",
    "",
    "?!",
    "rural life study",
    "notes",
]
LICENSES = [
    "CC0",
    "cc-by-nc 4.0",
    "v2.10 CC BY-SA",
    " permitted ",
    "CC  BY",
    "closed",
    "",
    "http://t.example/ODbL",
]
FILE_NAMES = [
    "a.csv",
    "A.CSV",
    "p.QDPX",
    "z.zip",
    "x.xml",
    "X.XML",
    "i.html",
    "",
    "dot.",
    ".rc",
    "d.e/f",
    "ä.txt",
]
FILE_NAMES += [
    "ö.txt",
    "😀.pdf",
    "n" * 120,
    "s" * 96 + ".tar.gz",
    "s" * 97 + ".gz",
    "t.txt\n",
]
STATUS_SAMPLES = [*STATUSES, *STATUSES, None, "", "succeeded", "SUCCEEDED "]
FILE_HEADERS = [
    b"",
    b"PK\x03\x04",
    b"<?xml?>",
    b"\xef\xbb\xbf<a/>",
    b"\xff\xfe<HTML>",
    b"<!DocType x",
    b"data",
    b"\x03\xc6",
]
FILE_HEADERS += [b"\xe4" * 495 + b"<html", b"\xe4" * 496 + b"<html", b"PK", b"PK data"]
SIZES = [4, 7, 0, 12, 10**18 - 1, 10**18, "4", 4.0, -4, None, MISSING]
STUDIES = ["KSD1", "KSD2", "ksd2", "KSD22", "KSD3892", "KSD3847"]
DOIS = [f"10.5/g.{number}" for number in range(40)] + ["10.5/ä *~+%", "10.5/", "bare"]


def generate_edge_case_tables(seed: int) -> dict[schemas.Table, list[dict]]:
    """Return shuffled rows for all thirteen tables, adding duplicates to the tables that allow them."""
    generator = _RandomDataGenerator(seed)
    raw_tables = {
        schemas.SEARCH_PAGES: list(generator.search_pages()),
        schemas.API_RESPONSES: list(generator.api_responses()),
        schemas.FEED_PAGES: list(generator.feed_pages()),
        schemas.LISTING_PAGES: list(generator.listing_pages()),
        schemas.FETCH_LOG: list(generator.fetch_log()),
        schemas.STATUS_UPDATES: list(generator.status_updates()),
    }
    tables = {
        table: rows + generator.choices(rows, k=len(rows) // 8)
        for table, rows in raw_tables.items()
    }
    tables |= {
        schemas.LANDED_FILES: list(generator.landed_files()),
        **generator.catalog(),
    }
    tables[schemas.FILE_ADDRESSES] = list(generator.file_addresses())
    return {table: generator.sample(rows, len(rows)) for table, rows in tables.items()}


def _build_json_object(**fields) -> dict:
    return {
        name.replace("stash_", "stash:"): value
        for name, value in fields.items()
        if value is not MISSING
    }


class _RandomDataGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, common_value, *rare_values, odds=0.8):
        return common_value if self.random() < odds else self.choice(rare_values)

    def or_nothing(self, value):
        return self.mostly(value, MISSING, None, "")

    def some(self, options, max_count):
        return self.choices(options, k=self.randint(0, max_count))

    def moment(self):
        """Return a timestamp around midnight on a five-minute boundary, occasionally offset by a microsecond."""
        return BASE_TIMESTAMP + timedelta(
            hours=21, minutes=5 * self.randrange(90), microseconds=self.mostly(0, 1, -1)
        )

    def sentence(self):
        return self.pick(" ", ", ", "-").join(self.sample(WORDS, self.randint(3, 9)))

    def tries(self, body_factory, odds=0.85):
        """Yield the attempts for one request. Successful attempts may have different response bodies."""
        statuses = self.mostly(
            [200],
            [503, 200],
            [None, 399, 200],
            [404],
            [400, None],
            [200, 200],
            [410],
            odds=odds,
        )
        for attempt, status in enumerate(statuses, 1):
            yield {
                "attempt": attempt,
                "fetched_at": self.moment(),
                "http_status": status,
                "body": body_factory(),
            }

    def damaged(self, body, odds=0.9):
        return self.mostly(
            body,
            None,
            "",
            body[: len(body) * 2 // 3],
            body[:-1],
            body + "<p>Bad gateway",
            odds=odds,
        )

    def link(self, path):
        return self.or_nothing(
            {"href": self.mostly(path, BASE_URL + path, "", None, odds=0.6)}
        )

    def list_path(self):
        return f"/v/{self.randrange(25)}/files" + self.mostly("", "?page=2", odds=0.7)

    def dataset(self):
        doi = self.choice(DOIS)
        names = ["Doe", " Roe ", ", Jr.,", "Ö;Ä"]
        authors = [
            _build_json_object(
                firstName=self.or_nothing(name), lastName=self.or_nothing("Poe")
            )
            for name in names
        ]
        license_object = _build_json_object(
            uri=self.or_nothing(self.choice(LICENSES)), name=self.or_nothing("MIT")
        )
        links = _build_json_object(
            stash_files=self.pick(MISSING, self.link(self.list_path())),
            stash_version=self.link(f"/v/{self.randrange(12)}"),
        )
        links |= _build_json_object(
            **{"self": self.pick(MISSING, self.link(f"/d/{self.randrange(9)}"))}
        )
        return _build_json_object(
            identifier=self.or_nothing(
                self.pick("doi:", "", "https://doi.example/", "http://doi.example/")
                + doi
            ),
            title=self.or_nothing(self.choice(TEXTS)),
            abstract=self.or_nothing(self.sentence()),
            description=self.or_nothing(self.choice(TEXTS)),
            publicationDate=self.or_nothing("2019-03-27"),
            lastModificationDate=self.or_nothing("2024"),
            license=self.or_nothing(
                self.pick("CC0", self.choice(LICENSES), license_object)
            ),
            authors=self.or_nothing(
                self.mostly(self.some([*authors, None], 3), *TEXTS)
            ),
            keywords=self.or_nothing(self.mostly(self.some([*TEXTS, None], 3), *TEXTS)),
            fieldOfScience=self.or_nothing(
                self.pick("Housing", ["Ageing", "Housing"], [" Care "], [], [None, "x"])
            ),
            _links=self.or_nothing(links),
        )

    def search_body(self):
        hits = [
            self.mostly(self.dataset(), None, 7, "text", [], {}, odds=0.9)
            for _ in range(self.randint(1, 6))
        ]
        page = self.mostly(
            {"_embedded": {"stash:datasets": hits}},
            {},
            [],
            {"_embedded": None},
            None,
            odds=0.95,
        )
        return self.damaged(json.dumps(page, ensure_ascii=self.pick(True, False)))

    def search_pages(self):
        for search_id in self.sample(range(-3, 90), 40):
            term = self.choice(TERMS)
            for page in self.mostly(
                [1, 2, 3], [2, 3], [1, 3], [1], [1, 2, 51], odds=0.6
            ):
                for response in self.tries(self.search_body):
                    yield {
                        "search_id": search_id,
                        "query_string": term,
                        "page": page,
                        **response,
                    }
        for page in range(1, 53):
            body = json.dumps(
                {
                    "_embedded": {
                        "stash:datasets": [
                            {"identifier": f"long/{page}", "license": "gpl"}
                        ]
                    }
                }
            )
            yield {
                "search_id": 2**40,
                "query_string": "long",
                "page": page,
                "http_status": 200,
                "body": body,
            }

    def file_list(self):
        def build_file_entry():
            relations = self.some(["stash:file-download", "stash:download", "self"], 3)
            links = _build_json_object(
                **{
                    relation: self.link(f"/f/{self.randrange(30)}")
                    for relation in relations
                }
            )
            entry = _build_json_object(
                path=self.or_nothing(self.choice(FILE_NAMES)),
                name=self.or_nothing("b.TXT"),
                _links=links,
            )
            return entry | _build_json_object(
                size=SIZES[len(json.dumps(entry)) % len(SIZES)]
            )

        files = [
            self.mostly(build_file_entry(), None, 3, odds=0.9)
            for _ in range(self.randint(0, 4))
        ]
        return _build_json_object(
            _embedded={"stash:files": files},
            _links=_build_json_object(next=self.link(self.list_path())),
        )

    def version(self):
        return _build_json_object(
            _links=_build_json_object(stash_files=self.link(self.list_path()))
        )

    def version_list(self):
        return {
            "_embedded": {
                "stash:versions": self.some([self.version(), self.version(), None], 3)
            }
        }

    def api_responses(self):
        factories = {self.list_path(): self.file_list for _ in range(70)} | {
            f"/v/{n}": self.version for n in range(10)
        }
        for doi in [*DOIS, *(f"doi:{doi}" for doi in DOIS)]:
            endpoint = f"/api/v2/datasets/{quote(doi, safe='')}"
            factories |= {
                f"{endpoint}/versions": self.version_list,
                f"{endpoint}/files": self.file_list,
            }
        response_ids = iter(self.sample(range(10_000), 1000))
        for path, factory in factories.items():
            for response in self.tries(
                lambda: self.damaged(
                    json.dumps(self.mostly(factory(), [], 1, odds=0.95))
                ),
                odds=0.7,
            ):
                yield {
                    "response_id": next(response_ids),
                    "url": BASE_URL + path,
                    **response,
                }

    def record(self):
        study = self.choice(STUDIES)
        identifiers = [
            f"https://doi.example/10.5/{study}",
            "http://doi.example/10.5/k",
            "see doi.example/1",
            study,
        ]
        identifiers += [
            "https://a.ksd.example/1",
            " https://b.ksd.example/2\n",
            "http://m.example",
            "http://n.example",
        ]
        identifiers += ["HTTP://ksd.example", "urn:KSD", "7", ""]
        texts = [
            "",
            " \n",
            "\xa0Ääni ",
            "a &amp; b &#228;",
            "<![CDATA[ <b>x</b> ]]>",
            "a; b",
            "007",
            "cc by 3.0",
        ]
        tags = "title creator subject description date language rights".split()
        elements = [(tag, text) for tag in tags for text in self.some(texts, 2)]
        elements += [("identifier", text) for text in self.some(identifiers, 4)]
        prefix = self.pick("dc", "d")
        lang = ' xml:lang="fi"'
        fields = "\n".join(
            f"<{prefix}:{tag}{self.pick('', lang)}>{text}</{prefix}:{tag}>"
            for tag, text in self.sample(elements, len(elements))
        )
        dublin_core = f'<o:dc xmlns:o="urn:o" xmlns:{prefix}="urn:dc">{fields}</o:dc>'
        content = self.mostly(
            dublin_core,
            "",
            "<note>x</note>",
            "<dc/>",
            dublin_core + "<dc><title>2nd</title></dc>",
        )
        identifier = self.mostly(
            f"<identifier> oai:{study}:{self.randrange(6)} </identifier>",
            "",
            "<identifier/>",
        )
        datestamp = self.mostly(
            f"<datestamp>2025-0{self.randint(1, 3)} </datestamp>", ""
        )
        status = self.mostly(
            "", ' status="deleted"', ' status="deleted"', ' status="Deleted"'
        )
        header = self.mostly(
            f"<header{status}>{identifier}{datestamp}</header>",
            "",
            "<header/>",
            odds=0.9,
        )
        return f"<record>{header}{self.mostly(f'<metadata>{content}</metadata>', '', odds=0.9)}</record>"

    def feed_body(self, page):
        size_attribute = self.pick(
            "",
            ' completeListSize="40"',
            ' completeListSize="many"',
            ' completeListSize="4.0"',
        )
        token = self.mostly(
            f"\n t{page + 1} ", "", " ", "stale", f"t{page}", "t2", odds=0.75
        )
        records_xml = "".join(self.record() for _ in range(self.randint(0, 4)))
        records_xml += self.mostly(
            f"<resumptionToken{size_attribute}>{token}</resumptionToken>", "", odds=0.95
        )
        valid_payload = f"<ListRecords>{records_xml}</ListRecords>"
        invalid_payloads = (
            '<error code="bad">x</error><error code="2nd"/>',
            valid_payload + "<error/>",
            '<error code=""/>',
        )
        invalid_payloads += (
            "<Identify/>",
            "<ListRecords/>",
            valid_payload + "<ListRecords><record/></ListRecords>",
        )
        root = f'<OAI-PMH xmlns="urn:oai">{self.mostly(valid_payload, *invalid_payloads, odds=0.92 if page < 5 else 0.4)}</OAI-PMH>'
        return self.damaged(
            self.pick("", '<?xml version="1.0"?>\n<!-- <x> -->')
            + root
            + self.pick("", "\n<!-- z -->")
        )

    def feed_pages(self):
        for feed_id in range(1, 46):
            for page in self.mostly([1, 2, 3, 4, 5], [2, 3], [1, 2, 4], [1]):
                for response in self.tries(lambda: self.feed_body(page)):
                    token = self.mostly(
                        f"t{page}" if page > 1 else None, None, "t2", "", odds=0.9
                    )
                    request = {
                        "feed_id": feed_id,
                        "set_spec": self.pick("a", ""),
                        "page": page,
                        "request_token": token,
                    }
                    yield request | response

    def listing_body(self):
        suffixes = ["?lang=en", "?", "", "x?"]
        links = [
            f'<a href="/Catalogue/{study}{self.choice(suffixes)}">'
            for study in self.some(STUDIES, 4)
        ]
        last_page_counters = (
            "Showing 10 / 9",
            "Showing 9/9",
            "",
            "showing 1 / 9",
            "Showing 5 / 5 Showing 1 / 9",
        )
        counter = self.mostly(
            self.pick("Showing 9 / 10", "Showing\n1/\t99999999999999999999"),
            *last_page_counters,
            odds=0.7,
        )
        return self.mostly(counter + "".join(links), None, odds=0.95)

    def listing_pages(self):
        for feed_id in range(5, 50):
            for page in self.mostly([0, 1, 2], [1, 2], [0, 2]):
                for response in self.tries(self.listing_body):
                    yield {"feed_id": feed_id, "page": page, **response}

    def fetch_log(self):
        for download_id in self.sample(range(5000), 500):
            source = self.pick("Grove", "Grove", "KSD", "Annex")
            study = self.choice(STUDIES)
            referrer = f"https://services.ksd.example/catalogue/{study}?tab=download&lang=en&study_language=en"
            for attempt in self.mostly(
                [1], [1, 2], [1, 2, 3], [1, 2, 3, 4], [2, 3], [1, 3], [4, 5], odds=0.3
            ):
                download_url = (
                    STUDY_DOWNLOAD_URL
                    if source == "KSD"
                    else f"{BASE_URL}/f/{download_id % 25}"
                )
                url = self.mostly(download_url, None, "", odds=0.95)
                final_urls = (
                    None,
                    "HTTPS://ID.example:1/SignIn",
                    "https://s.example/author?x",
                    "oauth/login",
                    "x://a#b",
                )
                status = self.mostly(
                    200, None, 399, 400, 401, 403, 404, 429, 429, 503, odds=0.6
                )
                started_at = self.moment()
                yield {
                    "download_id": download_id,
                    "attempt": attempt,
                    "started_at": started_at,
                    "file_id": self.pick(None, self.randrange(1, 260)),
                    "source": source,
                    "method": self.pick("GET", "GET", "POST", "post"),
                    "project_folder": self.pick("", "A", f"a{self.randrange(6)}"),
                    "file_name": self.choice(FILE_NAMES[:8]),
                    "file_url": url,
                    "referrer_url": self.mostly(referrer, None, ""),
                    "net_error": self.random() < 0.08,
                    "final_url": self.mostly(url, *final_urls),
                    "http_status": (
                        self.mostly(401, status, odds=0.55)
                        if source == "Annex"
                        else status
                    ),
                    "retry_after": self.pick(
                        None,
                        "0",
                        " 7 ",
                        "1.5",
                        "-1",
                        "+5",
                        "1234567890",
                        "000",
                        "\t7",
                        "7\n",
                    ),
                    "content_type": self.mostly(
                        "text/csv", None, "Text/HTML; charset=utf-8"
                    ),
                    "content_length": self.mostly(
                        "12",
                        None,
                        "",
                        f"{SIZE_LIMIT_BYTES}",
                        f" {SIZE_LIMIT_BYTES + 1} ",
                        "1e12",
                        "-600000000",
                    ),
                    "probe_head": self.mostly(None, *FILE_HEADERS, odds=0.5),
                    "bytes_read": self.mostly(
                        self.randrange(99), None, SIZE_LIMIT_BYTES, SIZE_LIMIT_BYTES + 1
                    ),
                    "head": self.choice([None, *FILE_HEADERS]),
                    "elapsed_ms": self.mostly(self.randrange(9), None),
                }

    def status_updates(self):
        for seq in self.sample(range(400_000), 420):
            file_id = self.mostly(self.randrange(1, 280), 7, odds=0.67)
            updated_at = self.moment() + timedelta(days=self.mostly(0, 2, -1))
            yield {
                "seq": seq,
                "file_id": file_id,
                "status": self.choice(STATUS_SAMPLES),
                "updated_at": updated_at,
            }

    def landed_files(self):
        folders = [
            "Grove/g.1",
            "Grove/g.2",
            "Grove/g.3",
            "Grove/_ _",
            "grove/g.1",
            "KSD/KSD1",
            "KSD/KSD2",
            "Annex/g.1",
        ]
        names = [
            *FILE_NAMES[:7],
            "file",
            "_.txt",
            "b.TXT",
            "KSD1.zip",
            "KSD2.zip",
            "s" * 95 + ".gz",
        ]
        paths = [
            f"files/{folder}/{name}"
            for folder in folders
            for name in self.sample(names, 10)
        ]
        for path in [*paths, "loose", "/rooted", "files//twice", "files/end/"]:
            content = self.choice(FILE_HEADERS)
            length = self.mostly(len(content), SIZE_LIMIT_BYTES, SIZE_LIMIT_BYTES + 1)
            yield {
                "path": path,
                "modified_at": self.moment(),
                "length": length,
                "content": content,
            }

    def file_addresses(self):
        for file_id in self.sample(range(1, 270), 200):
            url = self.mostly(
                f"{BASE_URL}/f/{self.randrange(40)}",
                STUDY_DOWNLOAD_URL,
                STUDY_DOWNLOAD_URL,
                None,
                "",
            )
            yield {
                "file_id": file_id,
                "file_url": url,
                "referrer_url": self.mostly(None, "", "https://r.example"),
            }

    def project(self, project_id):
        repository_id, url = self.pick(
            (2, BASE_URL),
            (2, BASE_URL),
            (11, "https://www.ksd.example"),
            (11, " "),
            (0, ""),
        )
        doi = self.mostly(self.choice(DOIS), "hot", odds=0.67)
        return {
            "id": project_id,
            "repository_id": repository_id,
            "repository_url": url,
            "project_url": self.pick(
                None,
                "",
                doi,
                *(f"{pad}{BASE_URL}/d/{self.randrange(40)}" for pad in ("", " ")),
            ),
            "title": self.mostly(self.sentence(), None, *TEXTS[:3], odds=0.6),
            "description": self.mostly(self.sentence(), None, *TEXTS, odds=0.4),
            "language": self.choice([None, *TEXTS]),
            "doi": self.mostly(
                doi,
                None,
                "",
                " ",
                f"doi:{doi}",
                f" DOI:{doi.upper()}",
                "doi:",
                odds=0.6,
            ),
            "upload_date": self.pick(
                None, "", "2019-03-27", "1.6.2019", "n.d.", "20190327", "12345 0987"
            ),
            "download_date": self.pick(
                None, "2024-01-01 00:00:00", "2025-01-01 00:00:00"
            ),
            "download_project_folder": self.pick(None, "", "g.1", "g.2", "KSD1", "ä /"),
        }

    def catalog(self):
        project_ids = self.sample(range(1, 300_000), 110)

        def children(count, **pools):
            parent_ids = (
                self.mostly(self.choice(project_ids), project_ids[-1], odds=0.67)
                for _ in range(count)
            )
            return [
                {"id": row_id, "project_id": parent_id}
                | {column: self.choice(pool) for column, pool in pools.items()}
                for row_id, parent_id in enumerate(parent_ids, 1)
            ]

        names = [f"Name{number}, Given" for number in range(200)] + [
            "",
            " name1, GIVEN\xa0",
            "Name2, G.",
            "?",
        ] * 3
        return {
            schemas.PROJECTS: [
                self.project(project_id) for project_id in project_ids[10:]
            ],
            schemas.FILES: children(
                250,
                file_name=FILE_NAMES,
                file_type=[None, "", "csv", "CSV"],
                status=STATUS_SAMPLES,
            ),
            schemas.KEYWORDS: children(
                700, keyword=[*WORDS, *TEXTS, *TERMS, " Field\xa0"]
            ),
            schemas.PERSONS: children(
                260, name=names, role=["AUTHOR"] * 8 + ["UNKNOWN", "author", " "]
            ),
            schemas.LICENSES: children(
                130,
                license=[
                    *LICENSES,
                    "Public Domain",
                    "CC BY-NC-ND",
                    "odc-by 1.0",
                    "PDDL",
                ],
            ),
        }
