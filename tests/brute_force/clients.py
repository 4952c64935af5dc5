"""Reference implementations of the jobs on client rows."""

import re

from tests.brute_force.values import fold, group_by, present


def client_names_ascii_fold(tables):
    for row in tables["client_rows"]:
        yield row["row_id"], fold(present(row["client_name"])), fold(
            present(row["pet_name"])
        )


def _contact_keys(row):
    digits = re.sub("[^0-9]", "", row["phone"] or "")
    if len(digits) >= 8 and set(digits) != {"0"}:
        yield digits
    if "@" in (row["email"] or ""):
        yield re.sub("[A-Z]", lambda match: match[0].lower(), row["email"].strip(" "))


def client_duplicate_groups(tables):
    group_by_client, first_client_by_contact = {}, {}
    for clinic_id, rows in group_by(
        tables["client_rows"], lambda row: row["clinic_id"]
    ).items():
        latest_exported_at = max(row["exported_at"] for row in rows)
        for row in rows:
            if row["exported_at"] == latest_exported_at and present(row["client_code"]):
                client = clinic_id, row["client_code"]
                group_by_client.setdefault(client, {client})
                for contact in _contact_keys(row):
                    client_group = group_by_client[client]
                    matched_group = group_by_client[
                        first_client_by_contact.setdefault(contact, client)
                    ]
                    smaller, larger = sorted((client_group, matched_group), key=len)
                    if smaller is not larger:
                        larger |= smaller
                        group_by_client.update(dict.fromkeys(smaller, larger))
    for group in {id(group): group for group in group_by_client.values()}.values():
        canonical_client = min(group)
        yield from ((*client, *canonical_client, len(group)) for client in group)
