"""Brute-force expected results for queries without reference SQL, computed row by row on small tables.

Each public method is named after its query. Methods that depend on a query with reference SQL use that SQL's results.
"""

import json
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import count
from urllib.parse import quote, urlencode
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from gleanery import schemas
from gleanery.functions.statuses import STATUS_COUNTERS
from gleanery.queries import catalog_sql, downloads_sql, search_sql
from gleanery.vocabulary import FAILED_LARGE, FAILED_LOGIN, FAILED_SERVER, SUCCEEDED
from tests.support import run_duckdb_query, read_table_rows

CATALOGUE_URL = "https://services.ksd.example/catalogue/"
RECORD_POSITION_COLUMNS = "feed_id page position"


def only(rows, columns: str) -> list[dict]:
    return [{column: row[column] for column in columns.split()} for row in rows]


def get_column_values(row: dict, columns: str) -> tuple:
    return tuple(row[column] for column in columns.split())


def group_rows(rows, key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_column_values(row, key_columns)].append(row)
    return groups


def find_connected_components(keys_by_node: dict) -> list[set]:
    """Return the connected components by merging the sets of nodes that share a key."""
    component_by_node = {node: {node} for node in keys_by_node}
    node_by_key = {}
    for node, keys in keys_by_node.items():
        for key in keys:
            small, large = sorted(
                (
                    component_by_node[node],
                    component_by_node[node_by_key.setdefault(key, node)],
                ),
                key=len,
            )
            if small is not large:
                large |= small
                component_by_node.update(dict.fromkeys(small, large))
    return list({id(nodes): nodes for nodes in component_by_node.values()}.values())


def greedy_max_coverage(
    items_by_group: dict[str, set], max_picks: int
) -> list[tuple[str, int]]:
    covered, picks = set(), []
    while len(picks) < max_picks and any(
        items - covered for items in items_by_group.values()
    ):
        best = max(
            sorted(items_by_group),
            key=lambda group: len(items_by_group[group] - covered),
        )
        picks.append((best, len(items_by_group[best] - covered)))
        covered |= items_by_group[best]
    return picks


def _find_children(element, name: str) -> list:
    return (
        [child for child in element.childNodes if child.localName == name]
        if element
        else []
    )


def _find_child(element, *path: str):
    for name in path:
        element = next(iter(_find_children(element, name)), None)
    return element


def _text(element) -> str:
    return "".join(node.data for node in element.childNodes).strip() if element else ""


def _get_attribute(element, name: str) -> str | None:
    return (
        element.getAttribute(name) if element and element.hasAttribute(name) else None
    )


def _is_http_success(row: dict) -> bool:
    return row["http_status"] is not None and row["http_status"] < 400


def _parse_feed_record(record) -> dict:
    header = _find_child(record, "header")
    dublin_core = _find_child(record, "metadata", "dc")
    values = defaultdict(list)
    for element in dublin_core.childNodes if dublin_core else []:
        if element.localName and _text(element):
            values[element.localName].append(_text(element))
    header_id = _text(_find_child(header, "identifier"))
    identifiers = values["identifier"]
    studies = [
        match.upper()
        for text in [*identifiers, header_id]
        for match in re.findall("(?ai)ksd[0-9]+", text)
    ]
    dois = [
        re.sub(r"https?://doi\.example/", "", text)
        for text in identifiers
        if "doi.example" in text
    ]
    links = [
        text
        for text in identifiers
        if text.startswith("http") and "doi.example" not in text
    ]
    urls = [link for link in links[::-1] if "ksd.example" in link] + links
    urls += [f"{CATALOGUE_URL}{study}?lang=en" for study in studies]
    deleted = _get_attribute(header, "status") == "deleted"
    return {
        "deleted": deleted,
        "is_usable": bool(header and dublin_core and not deleted),
        "header_id": header_id,
        "datestamp": _text(_find_child(header, "datestamp")),
        "title": "; ".join(values["title"]),
        "description": " ".join(values["description"]),
        "authors": "; ".join(values["creator"]),
        "keywords": "; ".join(values["subject"]),
        "language": "; ".join(values["language"]),
        "publication_date": "".join(values["date"][:1]),
        "license": " | ".join(values["rights"] or ["Unknown"]),
        "doi": "".join(dois[-1:]),
        "study_number": "".join(studies[:1]),
        "source_url": "".join(urls[:1]),
    }


def _parse_feed_page(row: dict) -> dict:
    page = row | {
        "error_code": None,
        "token": None,
        "list_size": None,
        "records": 0,
        "usable": 0,
        "entries": [],
    }
    if not _is_http_success(row):
        return page | {"state": "failed"}
    try:
        root = minidom.parseString(row["body"] or "").documentElement
    except ExpatError:
        return page | {"state": "malformed"}
    if _find_child(root, "error"):
        return page | {
            "state": "error",
            "error_code": _get_attribute(_find_child(root, "error"), "code"),
        }
    if not _find_child(root, "ListRecords"):
        return page | {"state": "no_list"}
    records = _find_children(_find_child(root, "ListRecords"), "record")
    entries = [
        row | {"position": position} | _parse_feed_record(record)
        for position, record in enumerate(records, 1)
    ]
    token = _find_child(root, "ListRecords", "resumptionToken")
    size = _get_attribute(token, "completeListSize") or ""
    return page | {
        "state": "ok",
        "token": _text(token) or None,
        "list_size": int(size) if size.isdigit() else None,
        "records": len(entries),
        "usable": sum(entry["is_usable"] for entry in entries),
        "entries": entries,
    }


def _sanitize_filename(text: str) -> str:
    stem, dot, suffix = re.sub(r"[^A-Za-z0-9 ._()-]", "_", text).rpartition(".")
    return stem[:95] + dot + suffix if dot else suffix[:100]


class BruteForceReference:
    def __init__(self, data_dir: str):
        self._table = cache(lambda table: read_table_rows(data_dir, table))
        self._sql = cache(lambda statement: run_duckdb_query(data_dir, statement))

    def _answers(self, table) -> dict[tuple, dict]:
        pages = group_rows(self._table(table), "feed_id page")
        return {
            key: min(
                attempts, key=lambda row: (not _is_http_success(row), row["attempt"])
            )
            for key, attempts in pages.items()
        }

    @cache
    def _feeds(self) -> dict[int, dict[int, dict]]:
        feeds = defaultdict(dict)
        for (feed_id, page_number), response in sorted(
            self._answers(schemas.FEED_PAGES).items()
        ):
            feeds[feed_id][page_number] = _parse_feed_page(response)
        return feeds

    def _feed_pages(self):
        return [page for pages in self._feeds().values() for page in pages.values()]

    def _feed_records(self):
        return [
            entry
            for page in self._feed_pages()
            for entry in page["entries"]
            if entry["is_usable"]
        ]

    def feed_page_validate(self):
        return only(
            self._feed_pages(),
            "feed_id page state error_code token list_size records usable",
        )

    def feed_record_normalize(self):
        fields = "title description authors keywords language publication_date license"
        return only(self._feed_records(), f"{RECORD_POSITION_COLUMNS} {fields}")

    def feed_identifier_resolve(self):
        return only(
            self._feed_records(),
            f"{RECORD_POSITION_COLUMNS} header_id doi study_number source_url",
        )

    def feed_cutoff(self):
        rows = []
        for pages in self._feeds().values():
            valid_pages = []
            while (not valid_pages or valid_pages[-1]["token"]) and pages.get(
                len(valid_pages) + 1, {}
            ).get("state") == "ok":
                valid_pages.append(pages[len(valid_pages) + 1])
                rows.append(
                    valid_pages[-1]
                    | {
                        "running_total": sum(page["usable"] for page in valid_pages),
                        "ending": None,
                    }
                )
            if valid_pages:
                rows[-1]["ending"] = (
                    "interrupted" if valid_pages[-1]["token"] else "complete"
                )
        return only(rows, "feed_id page usable running_total ending")

    def _fate(self, table, feed_id: int, page: int) -> str:
        attempts = [
            row
            for row in self._table(table)
            if (row["feed_id"], row["page"]) == (feed_id, page)
        ]
        if any(map(_is_http_success, attempts)):
            return "answered"
        return (
            "gone"
            if {404, 410} & {row["http_status"] for row in attempts}
            else "failed" if attempts else "missing"
        )

    def next_feed_requests(self):
        valid_pages = group_rows(self.feed_cutoff(), "feed_id")
        pending = defaultdict(list)
        for (feed_id,), attempts in sorted(
            group_rows(self._table(schemas.FEED_PAGES), "feed_id").items()
        ):
            last_page, pages, set_spec = (
                len(valid_pages[feed_id,]),
                self._feeds()[feed_id],
                min(row["set_spec"] for row in attempts),
            )
            token, fetch_status = (
                pages[last_page]["token"] if last_page else None
            ), self._fate(schemas.FEED_PAGES, feed_id, last_page + 1)
            pending[set_spec] = [
                row for row in pending[set_spec] if row["reason"] != "restart"
            ]
            if (last_page and not token) or pages.get(last_page + 1, {}).get(
                "error_code"
            ) == "noRecordsMatch":
                pending[set_spec] = []
            elif fetch_status in ("missing", "failed"):
                pending[set_spec].append(
                    {
                        "feed_id": feed_id,
                        "page": last_page + 1,
                        "request_token": token,
                        "reason": fetch_status,
                    }
                )
            elif fetch_status == "answered" or last_page:
                pending[set_spec].append(
                    {
                        "feed_id": None,
                        "page": 1,
                        "request_token": None,
                        "reason": "restart",
                    }
                )

        def build_url(set_spec: str, token: str | None) -> str:
            params = (
                {"resumptionToken": token}
                if token
                else {"metadataPrefix": "oai_dc", "set": set_spec}
            )
            return "https://services.ksd.example/v0/oai?verb=ListRecords&" + urlencode(
                params, quote_via=quote
            )

        return [
            row | {"set_spec": spec, "url": build_url(spec, row["request_token"])}
            for spec in pending
            for row in pending[spec]
        ]

    def feed_token_chain(self):
        rows = []
        for feed_id, pages in self._feeds().items():
            page_by_request_token = {
                page["request_token"]: page
                for page in reversed(pages.values())
                if page["state"] != "failed"
            }
            page, visited, end_state = page_by_request_token.get(None), [], "no_start"
            while page and page["page"] not in visited:
                visited.append(page["page"])
                end_state = (
                    "bad_page"
                    if page["state"] != "ok"
                    else "broken" if page["token"] else "complete"
                )
                page = page["token"] and page_by_request_token.get(page["token"])
            rows.append(
                {
                    "feed_id": feed_id,
                    "ending": "loop" if page else end_state,
                    "pages": len(visited),
                    "usable": sum(
                        pages[page_number]["usable"] for page_number in visited
                    ),
                    "last_page": visited[-1] if visited else None,
                }
            )
        return rows

    def _listings(self):
        """Yield each feed ID, the listing page bodies fetched so far, and whether pagination is finished."""
        responses = self._answers(schemas.LISTING_PAGES)
        for feed_id in {*self._feeds(), *(feed_id for feed_id, _ in responses)}:
            bodies, is_finished = [], False
            while (
                not is_finished
                and (response := responses.get((feed_id, len(bodies))))
                and _is_http_success(response)
            ):
                bodies.append(response["body"] or "")
                counters = re.findall(r"Showing\s+([0-9]+)\s*/\s*([0-9]+)", bodies[-1])
                is_finished = not any(
                    int(shown) < int(total) for shown, total in counters[:1]
                )
            yield feed_id, bodies, is_finished

    def next_listing_requests(self):
        url = (
            CATALOGUE_URL
            + "index?limit=50&study_language=en&lang=en&page={}&field=publishing_date&direction=descending"
        )
        url += "&dissemination_policy_string_facet=A&data_kind_string_facet=Qualitative"
        next_pages = [
            (feed_id, len(bodies))
            for feed_id, bodies, is_finished in self._listings()
            if not is_finished
        ]
        return [
            {
                "feed_id": feed_id,
                "page": page,
                "reason": fetch_status,
                "url": url.format(page),
            }
            for feed_id, page in next_pages
            if (fetch_status := self._fate(schemas.LISTING_PAGES, feed_id, page))
            != "gone"
        ]

    def open_study_list(self):
        rows = []
        for feed_id, bodies, _ in self._listings():
            studies = dict.fromkeys(
                re.findall(r"/CATALOGUE/(KSD[0-9]+)\?", " ".join(bodies).upper())
            )
            for ordinal, study in enumerate(studies or ["KSD3892", "KSD3847"], 1):
                rows.append(
                    {
                        "feed_id": feed_id,
                        "study_number": study,
                        "ordinal": ordinal,
                        "is_default": not studies,
                    }
                )
        return rows

    @cache
    def _classed_records(self):
        valid_pages = group_rows(self.feed_cutoff(), "feed_id page")
        open_studies = group_rows(self.open_study_list(), "feed_id study_number")
        rows = []
        for record in self._feed_records():
            study = record["study_number"]
            row = record | {
                "query_string": f"oai-pmh:{record['set_spec']}",
                "access_class": "B",
                "license_url": "",
            }
            file = {
                "file_name": f"{study}.zip",
                "file_type": "zip",
                "file_url": "",
                "referrer_url": "",
            }
            if (record["feed_id"], study) in open_studies:
                row |= {"access_class": "A", "license": "CC BY 4.0"}
                row["license_url"] = "https://commons.example/licenses/by/4.0/"
                file["file_url"] = f"{CATALOGUE_URL}download?lang=en&study_language=en"
                file["referrer_url"] = (
                    f"{CATALOGUE_URL}{study}?tab=download&lang=en&study_language=en"
                )
            if get_column_values(record, "feed_id page") in valid_pages:
                rows.append(
                    row | {"files": [file | {"status": FAILED_LOGIN}] if study else []}
                )
        return rows

    def feed_access_class(self):
        return only(
            self._classed_records(),
            f"{RECORD_POSITION_COLUMNS} study_number access_class license license_url query_string",
        )

    def feed_study_files(self):
        files = [
            record | file
            for record in self._classed_records()
            for file in record["files"]
        ]
        return only(
            files,
            f"{RECORD_POSITION_COLUMNS} file_name file_type file_url referrer_url status",
        )

    def stream_feed_upsert(self):
        entries = [
            entry
            for row in self._table(schemas.FEED_PAGES)
            for entry in _parse_feed_page(row)["entries"]
        ]
        entries.sort(
            key=lambda entry: get_column_values(
                entry, "datestamp feed_id page attempt position"
            )
        )
        latest_by_id = {
            entry["header_id"]: entry
            for entry in entries
            if entry["is_usable"] or entry["deleted"]
        }
        active_entries = [
            entry
            for header_id, entry in latest_by_id.items()
            if header_id and not entry["deleted"]
        ]
        return only(
            active_entries, "header_id datestamp feed_id study_number title license"
        )

    def stream_search_ingest(self):
        """Pass each attempt to the batch SQL as a separate search, since the stream processes every attempt."""
        rekeyed_sql = "SELECT * REPLACE (json_array(search_id, attempt, query_string) AS search_id) FROM main.search_pages"
        hits = self._sql(
            f"""WITH search_pages AS ({rekeyed_sql}) SELECT * FROM ({search_sql.SEARCH_PROJECT_NORMALIZE})
                SEMI JOIN ({search_sql.OPEN_LICENSE_FILTER}) USING (search_id, page, position)"""
        )
        rows = [
            hit
            | dict(
                zip(
                    ("search_id", "attempt", "query_string"),
                    json.loads(hit["search_id"]),
                )
            )
            | {"dataset_key": hit["doi"] or hit["source_url"]}
            for hit in hits
        ]
        rows.sort(
            key=lambda row: get_column_values(row, "search_id page attempt position"),
            reverse=True,
        )
        first_by_key = {row["dataset_key"]: row for row in rows if row["dataset_key"]}
        return only(
            first_by_key.values(),
            "dataset_key search_id page attempt position query_string title license",
        )

    @cache
    def _records(self) -> list[dict]:
        """Return records from both sources in discovery order, with their files set to the initial status."""
        hit_key_columns = "search_id page position"
        fields = group_rows(
            self._sql(search_sql.SEARCH_PROJECT_NORMALIZE), hit_key_columns
        )
        resolved_lists = group_rows(
            self._sql(search_sql.FILE_LIST_RESOLVE), hit_key_columns
        )
        files_by_list_url = group_rows(
            sorted(
                self._sql(search_sql.FILE_LIST_INGEST),
                key=lambda file: file["position"],
            ),
            "list_url",
        )
        records = []
        for key, (first_hit,) in sorted(
            group_rows(self._sql(search_sql.FIRST_SEEN_DEDUP), hit_key_columns).items()
        ):
            files = [
                file | {"status": FAILED_SERVER}
                for file in files_by_list_url[resolved_lists[key][0]["list_url"],]
            ]
            defaults = dict.fromkeys(("language", "study_number", "access_class"), "")
            records.append(
                fields[key][0]
                | first_hit
                | defaults
                | {"source": "Grove", "origin_id": key[0], "files": files}
            )
        for row in self._classed_records():
            records.append(
                row
                | {
                    "source": "KSD",
                    "origin_id": row["feed_id"],
                    "subject_area": row["keywords"],
                }
            )
        return records

    def source_union(self):
        return only(
            self._records(),
            """source origin_id page position query_string source_url doi title description authors keywords
               subject_area publication_date language license license_url study_number access_class""",
        )

    def _standard_license(self, text: str) -> str:
        row_sql = "SELECT 1 AS id, 1 AS project_id, '{}' AS license".format(
            text.replace("'", "''")
        )
        return self._sql(
            f"WITH catalog_licenses AS ({row_sql}) {catalog_sql.LICENSE_NORMALIZE}"
        )[0]["normalized"]

    @cache
    def _download_facts(self):
        outcomes = {}
        for download in sorted(
            self._sql(downloads_sql.DOWNLOAD_OUTCOMES),
            key=lambda row: row["download_id"],
        ):
            outcomes["Grove", download["file_url"], None] = download["status"]
            outcomes["KSD", download["file_url"], download["referrer_url"]] = download[
                "status"
            ]
        return outcomes, {
            file["path"]: file for file in self._table(schemas.LANDED_FILES)
        }

    def _on_disk(self, file: dict, source: str, folder: str) -> dict:
        path = f"files/{source}/{_sanitize_filename(folder)}/{_sanitize_filename(file['file_name'])}"
        landed_file = self._download_facts()[1].get(path)
        if not landed_file or landed_file["length"] <= 0:
            return file | {"path": path, "state": "empty" if landed_file else "absent"}
        is_invalid_xml = (
            file["file_name"].endswith(".xml") and landed_file["content"][:1] != b"<"
        )
        is_html = is_invalid_xml or re.search(
            b"(?i)<html|<!doctype", landed_file["content"][:500]
        )
        return file | {"path": path, "state": "html" if is_html else "landed"}

    def _downloaded(self, file: dict, source: str) -> dict:
        outcome = self._download_facts()[0].get(
            (source, file["file_url"], file.get("referrer_url")), FAILED_SERVER
        )
        status = SUCCEEDED if file["state"] == "landed" else outcome
        return file | {"status": status if file["file_url"] else FAILED_LOGIN}

    def _projects(
        self, sources=("Grove", "KSD"), download=False, after_id=0
    ) -> list[dict]:
        """Return the projects a harvest writes, each with lists of its child records keyed by table name."""
        repositories = {
            "Grove": (2, "https://grove.example"),
            "KSD": (11, "https://www.ksd.example"),
        }
        projects = []
        for project_id, record in enumerate(
            (row for row in self._records() if row["source"] in sources), after_id + 1
        ):
            source, files = record["source"], record["files"]
            folder = record["study_number"] or record["doi"].rpartition("/")[2]
            files = [
                self._on_disk(file, source, folder or str(project_id)) for file in files
            ]
            if download:
                files = [self._downloaded(file, source) for file in files]
            projects.append(
                record
                | dict(zip(("repository_id", "repository_url"), repositories[source]))
                | {
                    "id": project_id,
                    "project_url": record["source_url"],
                    "version": "",
                    "doi": record["doi"] or None,
                    "upload_date": record["publication_date"],
                    "download_repository_folder": source.lower(),
                    "download_project_folder": folder,
                    "download_version_folder": "",
                    "download_method": "API-CALL",
                    "catalog_projects": [project_id],
                    "catalog_files": files,
                    "catalog_keywords": list(
                        filter(None, map(str.strip, record["keywords"].split(";")))
                    ),
                    "catalog_persons": list(
                        filter(None, map(str.strip, record["authors"].split(";")))
                    ),
                    "catalog_licenses": (
                        [self._standard_license(record["license"])]
                        if record["license"]
                        else []
                    ),
                }
            )
        return projects

    def _written(self, table) -> list[dict]:
        ids = count(1)
        return [
            {
                "id": next(ids),
                "project_id": project["id"],
                "repository_id": project["repository_id"],
                "value": value,
            }
            for project in self._projects()
            for value in project[table.name]
        ]

    def new_project_rows(self):
        return only(
            self._projects(),
            " ".join(
                name for name in schemas.PROJECTS.columns if name != "download_date"
            ),
        )

    def new_child_rows(self):
        roles = {
            schemas.KEYWORDS: None,
            schemas.PERSONS: "AUTHOR",
            schemas.LICENSES: None,
        }
        rows = []
        for table, role in roles.items():
            rows += [
                row | {"table_name": table.name, "role": role}
                for row in self._written(table)
            ]
        return only(rows, "table_name id project_id value role")

    def harvest_metadata_only_job(self):
        return only(
            [row["value"] | row for row in self._written(schemas.FILES)],
            " ".join(schemas.FILES.columns),
        )

    def harvest_restart_job(self):
        return [
            {
                "table_name": table.name,
                "repository_id": repository_id,
                "row_count": len(rows),
                "projects": len(group_rows(rows, "project_id")),
                "min_id": rows[0]["id"],
                "max_id": rows[-1]["id"],
            }
            for table in schemas.CATALOG_TABLES
            for (repository_id,), rows in group_rows(
                self._written(table), "repository_id"
            ).items()
        ]

    @staticmethod
    def _counts(project: dict) -> dict:
        status_counts = Counter(file["status"] for file in project["catalog_files"])
        row_counts = {
            table.name.removeprefix("catalog_"): len(project[table.name])
            for table in schemas.CATALOG_TABLES
        }
        return row_counts | {
            name: status_counts[status] for name, status in STATUS_COUNTERS.items()
        }

    def harvest_run_counters(self):
        return [
            {
                "source": source,
                "projects": len(records),
                "files": sum(len(record["files"]) for record in records),
                "class_a_projects": sum(
                    record["access_class"] == "A" for record in records
                ),
            }
            for (source,), records in group_rows(self._records(), "source").items()
        ]

    def _highest_id(self, table) -> int:
        return max((row["id"] for row in self._table(table)), default=0)

    def download_queue(self):
        addresses = {row["file_id"]: row for row in self._table(schemas.FILE_ADDRESSES)}
        existing_files = {
            row["id"]: row | addresses.get(row["id"], {})
            for row in self._table(schemas.FILES)
        }
        files = [
            existing_files[row["file_id"]] | row
            for row in self._sql(downloads_sql.ALREADY_LANDED)
        ]
        ids = count(self._highest_id(schemas.FILES) + 1)
        for project in self._projects(after_id=self._highest_id(schemas.PROJECTS)):
            files += [
                file | {"file_id": next(ids), "project_id": project["id"]}
                for file in project["catalog_files"]
            ]

        downloads = defaultdict(list)
        for row in self._sql(downloads_sql.DOWNLOAD_OUTCOMES):
            for key in (
                row["file_id"],
                (row["file_url"], ""),
                (row["file_url"], row["referrer_url"]),
            ):
                downloads[key].append((row["download_id"], row["status"]))

        def needs_download(file: dict) -> bool:
            history = (
                downloads[file["file_id"]]
                + downloads[file["file_url"], file["referrer_url"]]
            )
            terminal_statuses = {
                None,
                SUCCEEDED,
                FAILED_LARGE,
                None if file["referrer_url"] else FAILED_LOGIN,
            }
            return file["status"] not in terminal_statuses and (
                not history or max(history)[1] == FAILED_SERVER
            )

        files = [
            file | {"referrer_url": file.get("referrer_url") or ""}
            for file in files
            if file.get("file_url")
        ]
        pending_groups = group_rows(
            (
                file
                for file in files
                if file["state"] != "landed" and needs_download(file)
            ),
            "path",
        ).values()
        rows = [
            min(group, key=lambda file: file["file_id"]) | {"files": len(group)}
            for group in pending_groups
        ]
        return only(
            rows, "path file_id project_id file_name file_url referrer_url state files"
        )

    def download_size_audit(self):
        responses = sorted(
            filter(_is_http_success, self._table(schemas.API_RESPONSES)),
            key=lambda row: row["response_id"],
        )
        bodies = {row["url"]: row["body"] for row in responses}
        bytes_by_attempt = {
            get_column_values(row, "download_id attempt"): row["bytes_read"]
            for row in self._table(schemas.FETCH_LOG)
        }
        downloads = sorted(
            self._sql(downloads_sql.DOWNLOAD_OUTCOMES),
            key=lambda row: row["download_id"],
        )
        bytes_by_url = {
            row["file_url"]: bytes_by_attempt.get(
                get_column_values(row, "download_id deciding_attempt")
            )
            for row in downloads
        }
        rows = []
        for project in self._projects(["Grove"], download=True):
            for file in (
                file for file in project["catalog_files"] if file["status"] == SUCCEEDED
            ):
                list_entry = json.loads(bodies[file["list_url"]])["_embedded"][
                    "stash:files"
                ][file["position"] - 1]
                listed_bytes = list_entry.get("size")
                evidence = "download"
                actual_bytes = bytes_by_url.get(file["file_url"])
                if file["state"] == "landed":
                    evidence = "disk"
                    actual_bytes = self._download_facts()[1][file["path"]]["length"]
                if re.fullmatch(
                    "[0-9]{1,18}", json.dumps(listed_bytes)
                ) and actual_bytes not in (None, listed_bytes):
                    sizes = {
                        "evidence": evidence,
                        "listed_bytes": listed_bytes,
                        "actual_bytes": actual_bytes,
                    }
                    rows.append(file | sizes | {"project_id": project["id"]})
        return only(
            rows,
            "project_id position file_name file_url path evidence listed_bytes actual_bytes",
        )

    def harvest_search_job(self):
        projects = [
            project | self._counts(project)
            for project in self._projects(["Grove"], download=True)
        ]
        return only(
            projects,
            f"id query_string doi title keywords persons licenses files {' '.join(STATUS_COUNTERS)}",
        )

    def harvest_feed_job(self):
        rows = []
        for project in self._projects(["KSD"], download=True):
            (file,) = project["catalog_files"] or [{"file_name": None, "status": None}]
            rows.append(
                project
                | self._counts(project)
                | file
                | {"license": project["catalog_licenses"][0]}
            )
        return only(
            rows,
            "id query_string doi title project_url keywords persons license file_name status",
        )

    def harvest_all_job(self):
        initial_stats = self._sql(catalog_sql.CATALOG_STATS_JOB)
        metrics = Counter(
            {(row["metric"], row["detail"]): row["value"] for row in initial_stats}
        )
        for table in schemas.CATALOG_TABLES:
            metrics["max_id", table.name] = self._highest_id(table)
        for project in self._projects(
            download=True, after_id=metrics["max_id", "catalog_projects"]
        ):
            metrics["by_source", project["repository_url"]] += 1
            for name, increment in self._counts(project).items():
                table_keys = [(f"total_{name}", ""), ("max_id", f"catalog_{name}")]
                keys = [(name, "")] if name in STATUS_COUNTERS else table_keys
                metrics.update(dict.fromkeys(keys, increment))
        return [
            {
                "metric": metric,
                "detail": detail,
                "value": (value or None) if metric == "max_id" else value,
            }
            for (metric, detail), value in metrics.items()
        ]

    def _merged_projects(self) -> list[dict]:
        """Return the upserted projects table. Matched and inserted rows hold their source project in ``incoming``."""

        def deduplicate_by_key(projects):
            keyed = (
                (row["repository_id"], row["doi"] or row["project_url"], row)
                for row in projects
            )
            return {
                (repository, key): project
                for repository, key, project in reversed(list(keyed))
                if key
            }

        merged = [
            row | {"action": "untouched"} for row in self._table(schemas.PROJECTS)
        ]
        merged.sort(key=lambda row: row["id"])
        target_by_key = deduplicate_by_key(merged)
        for key, project in sorted(
            deduplicate_by_key(self._projects()).items(), key=lambda item: item[1]["id"]
        ):
            (updates,) = only([project], "title description upload_date")
            if key not in target_by_key:
                target_by_key[key] = project | {
                    "id": merged[-1]["id"] + 1 if merged else 1,
                    "action": "inserted",
                }
                merged.append(target_by_key[key])
            elif all(
                (target_by_key[key][column] or "") == value
                for column, value in updates.items()
            ):
                target_by_key[key]["action"] = "unchanged"
            else:
                target_by_key[key].update(updates, action="updated")
            target_by_key[key]["incoming"] = project
        return merged

    def catalog_merge_job(self):
        return only(
            self._merged_projects(),
            "id repository_id doi project_url title description upload_date action",
        )

    def catalog_merge_children(self):
        upserted = sorted(
            (row for row in self._merged_projects() if "incoming" in row),
            key=lambda r: r["incoming"]["id"],
        )
        rows = []
        for table in schemas.CHILD_TABLES:
            value_column, ids = list(table.columns)[2], count(
                self._highest_id(table) + 1
            )
            defaults = {
                "table_name": table.name,
                "role": None,
                "file_type": None,
                "status": None,
            }
            merged = [
                defaults | row | {"value": row[value_column], "action": "kept"}
                for row in self._table(table)
            ]
            existing_by_project = group_rows(
                sorted(merged, key=lambda row: row["id"]), "project_id"
            )
            for project, child in (
                (project, child)
                for project in upserted
                for child in project["incoming"][table.name]
            ):
                child, existing = (
                    child if table == schemas.FILES else {value_column: child}
                ), existing_by_project[
                    project["id"],
                ]
                child = (
                    defaults
                    | child
                    | {
                        "value": child[value_column],
                        "role": "AUTHOR" if table == schemas.PERSONS else None,
                    }
                )
                if table == schemas.LICENSES and existing:
                    if self._standard_license(existing[0]["value"]) != child["value"]:
                        existing[0].update(value=child["value"], action="updated")
                elif all(
                    get_column_values(row, "value role")
                    != get_column_values(child, "value role")
                    for row in existing
                ):
                    merged.append(
                        child
                        | {
                            "id": next(ids),
                            "project_id": project["id"],
                            "action": "inserted",
                        }
                    )
            rows += merged
        return only(rows, "table_name id project_id value role file_type status action")

    def search_term_cover(self):
        terms = {
            row["search_id"]: row["query_string"]
            for row in self._table(schemas.SEARCH_PAGES)
        }
        identifiers_by_term = defaultdict(set)
        for hit in self._sql(search_sql.OPEN_LICENSE_FILTER):
            identifiers_by_term[terms[hit["search_id"]]] |= {hit["identifier"]} - {""}
        rows = []
        covered = 0
        total = len(set().union(*identifiers_by_term.values()))
        for pick, (term, gained) in enumerate(
            greedy_max_coverage(identifiers_by_term, 26), 1
        ):
            covered += gained
            rows.append(
                dict(
                    pick=pick,
                    term=term,
                    gained=gained,
                    covered=covered,
                    covered_share=covered / total,
                )
            )
        return rows

    def project_identity_clusters(self):
        match_keys = {}
        for project in self._table(schemas.PROJECTS):
            doi = (project["doi"] or "").strip().lower().removeprefix("doi:")
            url = (project["project_url"] or "").strip()
            match_keys[project["id"]] = [
                key for key in (("doi", doi), ("url", url)) if key[1]
            ]
        rows = []
        for cluster in find_connected_components(match_keys):
            cluster_fields = {"cluster_id": min(cluster), "cluster_size": len(cluster)}
            rows += [
                {"project_id": project_id, **cluster_fields} for project_id in cluster
            ]
        return rows

    def _projects_by_author(self) -> dict[str, set]:
        author_projects = defaultdict(set)
        for person in self._table(schemas.PERSONS):
            if person["role"] == "AUTHOR" and person["name"].strip():
                author_projects[person["name"].strip().lower()].add(
                    person["project_id"]
                )
        return author_projects

    def coauthor_groups(self):
        author_projects = self._projects_by_author()
        rows = []
        for group in find_connected_components(author_projects):
            projects = set().union(*(author_projects[author] for author in group))
            group_fields = {
                "group_id": min(projects),
                "group_authors": len(group),
                "group_projects": len(projects),
            }
            rows += [{"author": author, **group_fields} for author in group]
        return rows

    def author_rank(self):
        author_projects = self._projects_by_author()
        author_counts = Counter(
            project for projects in author_projects.values() for project in projects
        )
        scores = {author: 1 / len(author_projects) for author in author_projects}
        for _ in range(20):
            project_scores = Counter()
            for author, projects in author_projects.items():
                project_scores.update(
                    dict.fromkeys(projects, scores[author] / len(projects))
                )
            for author, projects in author_projects.items():
                scores[author] = 0.15 / len(author_projects) + 0.85 * sum(
                    project_scores[project] / author_counts[project]
                    for project in projects
                )
        return [
            {"author": author, "projects": len(author_projects[author]), "score": score}
            for author, score in scores.items()
        ]
