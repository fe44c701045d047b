"""An optional platform that also serves as a template for adding your own.

Opt in per job, with `platforms=(*STANDARD_PLATFORMS, HIREQUILL)` or `--platform hirequill`.
"""

from jobloom.platforms.spec import Platform

HIREQUILL = Platform(
    name="Hirequill",
    postings_at="data.openings",
    fields={
        "platform_job_id": "ref",
        "title": "headline",
        "url": "link",
        "location": "office.city",
        "description": "body",
        "published": "posted",
    },
)
