"""Sequential reference implementations of the ingestion jobs, using a dict as the object store."""

import hashlib
from collections import Counter

from tests.brute_force import reading, reports


def mirror(tables, store):
    """Sync files into `store` and return the action per key for each site with a valid listing."""
    pages = reading.latest_by_url(tables.listing_pages)
    downloads = reading.latest_by_url(tables.file_downloads)
    actions_by_site = {}
    for site in tables.sites:
        html = reading.payload(pages.get((site.site_id, site.base_url)), "html")
        if html is not None:
            actions_by_site[site.site_id] = {
                site.key_prefix + name: _sync_file(site, name, downloads, store)
                for name in reading.names(html)
            }
    return actions_by_site


def replay_daily_runs(tables, store):
    """Replay the daily mirror runs, updating `store` in place, and return one row per run."""

    def get_run_key(request):
        return request.site_id, request.fetched_at.date()

    sites_by_id = {site.site_id: site for site in tables.sites}
    downloads_by_run = reading.group_by(tables.file_downloads, get_run_key)
    runs = []
    for run_key, pages in sorted(
        reading.group_by(tables.listing_pages, get_run_key).items()
    ):
        site = sites_by_id.get(run_key[0])
        page = site and reading.latest_by_url(pages).get((site.site_id, site.base_url))
        if not page:
            continue
        names = reading.names(reading.payload(page, "html"))
        downloads = reading.latest_by_url(downloads_by_run[run_key])
        written_count, failed_file = 0, None
        for name in names:
            action = _sync_file(site, name, downloads, store)
            if action == "failed":
                failed_file = name
                break
            written_count += action != "unchanged"
        runs.append((*run_key, len(names), written_count, failed_file))
    return runs


def snapshot(tables, store):
    """Write API snapshots to `store` and return each site's outcome."""
    latest_responses = {
        response.site_id: response
        for response in reading.sort_by_fetch_order(tables.api_responses)
    }
    outcomes = {}
    for site in tables.sites:
        response = latest_responses.get(site.site_id)
        if response is None:
            outcomes[site.site_id] = "no_response"
        elif response.status is None or response.status >= 400:
            outcomes[site.site_id] = "http_error"
        elif (data := reading.extract_data_array(response)) is None:
            outcomes[site.site_id] = "bad_body"
        else:
            outcomes[site.site_id] = "written"
            store[site.site_id, site.snapshot_key] = reading.json_text(data).encode()
    return outcomes


def mirror_sync(tables):
    store = reading.objects_by_key(tables)
    for site_id, actions in mirror(tables, store).items():
        for key, action in actions.items():
            content = store.get((site_id, key))
            if content is None:
                yield site_id, key, action, None, None
            else:
                yield site_id, key, action, hashlib.md5(content).hexdigest(), len(
                    content
                )


def sync_targets(tables):
    pages = reading.latest_by_url(tables.listing_pages)
    for site in tables.sites:
        html = reading.payload(pages.get((site.site_id, site.base_url)), "html")
        for pos, name in enumerate(reading.names(html)):
            yield site.site_id, pos, site.base_url + name, site.key_prefix + name


def sync_dry_run(tables):
    store = reading.objects_by_key(tables)
    actions_by_site = mirror(tables, store)
    for site in tables.sites:
        actions = actions_by_site.get(site.site_id, {})
        action_counts = Counter(actions.values())
        written_keys = [
            key for key, action in actions.items() if action in ("insert", "update")
        ]
        yield (
            site.site_id,
            site.site_id in actions_by_site,
            *(
                action_counts[action]
                for action in ("insert", "update", "unchanged", "failed")
            ),
            sum(len(store[site.site_id, key]) for key in written_keys),
        )


def mirror_daily_restart(tables):
    return replay_daily_runs(tables, reading.objects_by_key(tables))


def api_snapshot(tables):
    store = reading.objects_by_key(tables)
    outcomes = snapshot(tables, store)
    for site in tables.sites:
        records = reports.read_snapshot(site, store)
        raw_values = [
            record.get("Population") for record in reading.filter_json_objects(records)
        ]
        populations = [
            value for value in raw_values if reading.as_integer(value) is not None
        ]
        totals = None if records is None else len(records), (
            sum(populations) if populations else None
        )
        yield site.site_id, site.snapshot_key, outcomes[site.site_id], *totals


def daily_ingest_and_report(tables):
    store = reading.objects_by_key(tables)
    actions_by_site = mirror(tables, store)
    outcomes = snapshot(tables, store)
    for site in tables.sites:
        actions = actions_by_site.get(site.site_id, {})
        written_keys = [
            key for key, action in actions.items() if action in ("insert", "update")
        ]
        if outcomes[site.site_id] == "written":
            written_keys.append(site.snapshot_key)
        if any(key.endswith(".json") for key in written_keys):
            joined_counts = Counter(
                row[1] for row in reports.join_population(site, store)
            )
            for best_year_row in reports.compute_best_years(site, store):
                yield *best_year_row, joined_counts[
                    best_year_row[1]
                ], *reports.compute_statistics(site, store)[1:]


def _sync_file(site, name, downloads, store):
    content = reading.payload(
        downloads.get((site.site_id, site.base_url + name)), "content"
    )
    key = site.site_id, site.key_prefix + name
    if content is None:
        return "failed"
    if content == store.get(key, b""):
        return "unchanged"
    action = "update" if key in store else "insert"
    store[key] = content
    return action
