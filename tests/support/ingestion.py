"""A fake site with a file-backed web directory and API, plus object store inspection helpers."""

import pyarrow.parquet as pq

from serieslake.sources.web import LiveFetcher, WebSources
from tests.support.tables import create_input_df

LIVE_WEB = WebSources.live(LiveFetcher(tasks=2))
OBJECTS_SCHEMA = (
    "site_id bigint, object_key string, content binary, content_type string"
)


class Site:
    """Fake site with mirror prefix `m/`, series key `m/s.data.0` and snapshot key `people.json`."""

    def __init__(self, parent_dir, site_id=1):
        self.site_id = site_id
        self.folder = parent_dir / f"site {site_id}"
        self.folder.mkdir()

    def publish(self, files):
        """Write an index page listing `files` in order, and serve those whose content is not None."""
        links = "".join(f'<a href="/elsewhere/{name}">file</a>' for name in files)
        (self.folder / "index.html").write_text(
            f'<a href="../">up</a>{links}', encoding="utf-8"
        )
        for name, content in files.items():
            if content is None:
                (self.folder / name).unlink(missing_ok=True)
            else:
                (self.folder / name).write_bytes(content)

    def answer(self, body):
        """Set the API response body."""
        (self.folder / "api").write_text(body, encoding="utf-8")

    def settings(self):
        """Return this site's row for the `sites` table."""
        base_url = f"{self.folder.as_uri()}/"
        return (
            self.site_id,
            base_url,
            "m/",
            "m/s.data.0",
            f"{base_url}api",
            "people.json",
        )


def create_sites_df(spark, *sites):
    """Create a `sites` DataFrame from the given sites."""
    return create_input_df(spark, "sites", [site.settings() for site in sites])


def read_stored_files(root):
    """Return the bytes of every file in the store at `root`, keyed by `<site_id>/<object_key>`."""
    objects_dir = root / "objects"
    files = (path for path in objects_dir.rglob("*") if path.is_file())
    return {
        path.relative_to(objects_dir).as_posix(): path.read_bytes() for path in files
    }


def read_logged_events(root):
    """Return the event log of the store at `root` as a list of dictionaries."""
    files = (root / "events").glob("*/*.parquet")
    return [event for path in files for event in pq.read_table(path).to_pylist()]


def read_logged_keys(root):
    """Return the sorted object keys from the event log, including duplicates."""
    return sorted(event["object_key"] for event in read_logged_events(root))
