"""Builders for small test inputs. All companies, postings and pages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

BASE_DATE = datetime(2025, 3, 3)
LEVER_URL_PREFIX = "https://jobs.lever.example"


def day(number: float) -> datetime:
    return BASE_DATE + timedelta(days=number)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls first), or as scalars if exactly one column is given."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_ashby_posting(job_id: str | None, **fields: object) -> dict:
    """Build an Ashby posting that matches the default criteria."""
    defaults = {
        "title": "Data Engineer",
        "location": "Remote US",
        "jobUrl": f"https://x/{job_id}",
    }
    return {"id": job_id, **defaults, **fields}


def make_fetch(
    fetch_id: int, body: object, platform: str = "Ashby", at: float = 0, **columns
) -> dict:
    """Build a saved response. A list body is serialized in the platform's format; text is used as is."""
    if isinstance(body, list):
        body = json.dumps(body if platform in ("Lever", "Rippling") else {"jobs": body})
    timestamps = {"fetched_at": day(at), "landed_at": day(at)}
    board = {"platform": platform, "company_code": "acme"}
    return {
        "fetch_id": fetch_id,
        **board,
        **timestamps,
        "http_status": 200,
        "body": body,
        **columns,
    }


def make_company(
    company_id: int, name: str = "acme", platform: str = "Ashby", **columns
) -> dict:
    return {"id": company_id, "name": name, "platform": platform, **columns}


def make_job(job_id: int, **columns: object) -> dict:
    return {
        "id": job_id,
        "title": "Data Engineer",
        "url": f"https://x/{job_id}",
        **columns,
    }


def make_description(path: str, text: str | None, platform: str = "ashby") -> tuple:
    return (path, platform, "acme", path, text)


def make_search_result_html(href: str) -> str:
    return f'<article data-testid="result"><a href="{href}">A role</a></article>'


def make_search_page(
    search_id: int, page_no: int, *slugs: str, at: float = 0, **columns
) -> dict:
    return {
        "search_id": search_id,
        "page_no": page_no,
        "platform": "Lever",
        "search_role": "Data Engineer",
        "url_pattern": LEVER_URL_PREFIX,
        "fetched_at": day(at),
        "html": "".join(
            make_search_result_html(f"{LEVER_URL_PREFIX}/{slug}") for slug in slugs
        ),
        **columns,
    }
