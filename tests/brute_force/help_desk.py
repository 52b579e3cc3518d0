"""In-memory reference implementations that compute the expected rows of each query from a folder of tables."""

import html
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import annotations, spans
from tests.brute_force.annotations import LABEL_MAPPING, safe_divide, pii_scores
from tests.brute_force.detectors import DETECTORS, Dictionaries, TextDetectors
from tests.brute_force.text import (
    find,
    is_blank,
    overlapping_token_indices,
    sentences,
    shape,
    tokens,
)
from ticketveil.schemas import ANONYMIZED_TYPES, MODEL_TYPES, TECHNICAL_SECRETS


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def out_path(path):
    folder, slash, name = path.rpartition("/")
    stem, dot, extension = name.rpartition(".")
    return f"{folder}{slash}{stem}{dot}anonymized.{extension}"


def covered(findings):
    return {position for start, end, *_ in findings for position in range(start, end)}


class Tables:
    """Cached access to a folder's Parquet tables and to the detector findings for any text."""

    def __init__(self, folder, **extra_rows):
        self.folder = str(folder)
        self.rows = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            + extra_rows.get(name, [])
        )
        dictionaries = Dictionaries(
            *map(self.rows, ("word_lists", "user_accounts", "companies", "projects"))
        )
        self.words = dictionaries.words
        self.text = cache(lambda text: TextDetectors(text, dictionaries))
        self.found = cache(lambda text, detector: self.text(text).findings(detector))

    def positive(self, text, detectors=DETECTORS):
        """Return ``(span, detector)`` for every finding with a score above 0."""
        return [
            (span, name)
            for name in detectors
            for span in self.found(text, name)
            if span[3] > 0
        ]

    def settled(self, text, model_spans=()):
        candidates = [span for span, _ in self.positive(text)] + [
            s for s in model_spans if s[2] in MODEL_TYPES
        ]
        return spans.resolve_overlaps(
            [span for span in candidates if span[2] in ANONYMIZED_TYPES], text
        )


class TicketQueries(Tables):
    """Queries over the tickets and the spans predicted by external models."""

    @cached_property
    def tickets(self):
        return {row["doc_id"]: SimpleNamespace(**row) for row in self.rows("tickets")}

    @cached_property
    def usable(self):
        return group_by_key(
            (
                row["doc_id"],
                (row["start_pos"], row["end_pos"], row["entity_type"], row["score"]),
            )
            for row in self.rows("model_spans")
            if 0 < (row["score"] or 0) <= 1 and 0 <= row["start_pos"] < row["end_pos"]
        )

    def guesses(self, ticket):
        return [
            span
            for span in self.usable.get(ticket.doc_id, [])
            if span[1] <= len(ticket.text or "")
        ]

    @cached_property
    def hidden(self):
        """Each ticket paired with its spans to anonymize, after overlap resolution."""
        return [
            (ticket, self.settled(ticket.text, self.guesses(ticket)))
            for ticket in self.tickets.values()
        ]

    @cached_property
    def newest(self):
        versions = sorted(
            self.hidden, key=lambda pair: (pair[0].modified_at, pair[0].doc_id)
        )
        return list(
            {ticket.path: (ticket, resolved) for ticket, resolved in versions}.values()
        )

    def per_ticket(self, get_rows):
        return [
            (doc_id, *row)
            for doc_id, ticket in self.tickets.items()
            for row in get_rows(ticket)
        ]

    def with_text(self, get_spans):
        return self.per_ticket(
            lambda ticket: [
                (*span, ticket.text[span[0] : span[1]]) for span in get_spans(ticket)
            ]
        )

    def detect(self, detector):
        return self.with_text(lambda ticket: self.found(ticket.text, detector))

    def extract_urls(self):
        return self.per_ticket(lambda ticket: self.text(ticket.text).urls())

    def join_address_blocks(self):
        return self.with_text(lambda ticket: self.text(ticket.text).address_blocks())

    def scan_custom_patterns(self):
        def find_matches(ticket):
            for entity_type, pattern, base_score, boosted_score, context_words in (
                ("ID_NUMBER", r"\bID-[0-9]{8}\b", 0.7, 1.0, ["badge"]),
                (
                    "HEX_FINGERPRINT",
                    r"\bSHA256:[A-Za-z0-9+/]{8,}={0,2}\b",
                    0.35,
                    0.7,
                    ["ssh", "key"],
                ),
                ("JOB_NUMBER", r"\b[0-9]{7}\b", 0.01, 0.4, ["job"]),
            ):
                for start, end, _ in find(pattern, ticket.text):
                    is_boosted = self.text(ticket.text).near(start, end, context_words)
                    yield start, end, entity_type, (
                        boosted_score if is_boosted else base_score
                    ), is_boosted

        return self.with_text(find_matches)

    def analyze_tickets(self):
        def get_findings(ticket):
            candidates = self.positive(ticket.text)
            candidates += [
                (span, "model")
                for span in self.guesses(ticket)
                if span[2] in MODEL_TYPES
            ]
            recognizers = group_by_key(candidates)
            return [
                (*span, ticket.text[span[0] : span[1]], min(recognizers[span]))
                for span in spans.dedupe(recognizers)
            ]

        return self.per_ticket(get_findings)

    def explain_finding_scores(self):
        context_words = {
            "detect_passcodes": "access code passcode",
            "detect_ip_addresses": "ip ipv4 ipv6",
            "detect_defanged_ips": "ip ipv4",
            "detect_defanged_emails": "email contact mail",
            "detect_hex_fingerprints": "fingerprint fp ssh host hostkey pubkey public key auth verify known_hosts"
            " sha1 sha256 md5 rsa",
        }
        for doc_id, start, end, entity_type, score, _, name in self.analyze_tickets():
            text = self.text(self.tickets[doc_id].text)
            case = (name.removeprefix("detect_"), round(score, 2))
            is_oov = case in {
                ("known_usernames", 0.8),
                ("hex_fingerprints", 0.45),
                ("hex_fingerprints", 0.7),
            }
            in_header = case in {("known_usernames", 0.9), ("poster_usernames", 0.9)}
            keyword = (
                text.cue(start, end, context_words[name].split())
                if name in context_words
                else None
            )
            if case == ("known_usernames", 0.5):
                keyword = text.previous(
                    overlapping_token_indices(text.tokens, start, end)[0]
                ).lower()
            yield doc_id, start, end, entity_type, score, name, is_oov or name == "detect_passcodes", in_header, keyword

    def boost_by_context_lemmas(self):
        def build_lemma_map(*words):
            stem = {"phone": "phon", "ip": "ipp"}
            inflections = [
                (word + "s", stem.get(word, word) + "ed", stem.get(word, word) + "ing")
                for word in words
            ]
            return {
                form: word
                for word, forms in zip(words, inflections)
                for form in (word, *forms)
            }

        lemmas_by_type = {
            "EMAIL_ADDRESS": build_lemma_map("email", "contact", "mail"),
            "SECRET_URL_IP": build_lemma_map("ip", "ipv4", "packet", "block"),
            "PHONE_NUMBER": build_lemma_map("phone", "number", "call"),
            "PORT_NUMBER": build_lemma_map("port", "listen"),
        }
        for (
            doc_id,
            start,
            end,
            entity_type,
            score,
            *_,
            detector_keyword,
        ) in self.explain_finding_scores():
            words, lemmas = self.text(
                self.tickets[doc_id].text
            ).tokens, lemmas_by_type.get(entity_type, {})
            first, stop = sum(word.end <= start for word in words), sum(
                word.start < end for word in words
            )
            keywords = [
                word.text
                for word in words[max(first - 10, 0) : stop + 10]
                if word.text.lower() in lemmas
            ]
            boosted_score = (
                min(max(score + 0.35, 0.4), 1.0)
                if keywords and detector_keyword is None
                else score
            )
            context_match = (
                (keywords[0], lemmas[keywords[0].lower()]) if keywords else (None, None)
            )
            yield doc_id, start, end, entity_type, score, boosted_score, *context_match

    def screen_wordlike_usernames(self):
        occurrences = group_by_key(
            (
                re.sub("^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "", word).lower(),
                (doc_id, prev.lower()),
            )
            for doc_id, ticket in self.tickets.items()
            for prev, word in pairwise(
                ["", *(token.text for token in self.text(ticket.text).tokens)]
            )
        )
        for name in {
            row["username"]
            for row in self.rows("user_accounts")
            if not is_blank(row["username"])
        }:
            mentions = occurrences[name.lower()]
            n_in_context = sum(
                prev in ("user", "users", "username", "usernames", "finger", "/")
                for _, prev in mentions
            )
            yield name, len(mentions), len(dict(mentions)), n_in_context

    def export_annotation_drafts(self, per_file=100):
        labels = {
            "PERSON": "CLIENT_NAME",
            "NRP": "ETHNICITY",
            "US_SSN": "SSN",
            "ID": "ID_NUMBER",
        }
        labels |= dict.fromkeys(("LOCATION", "LOC"), "ADDRESS")
        findings = group_by_key(
            (r[0], (*r[1:3], labels.get(r[3], r[3]), r[4]))
            for r in self.analyze_tickets()
        )
        latest_ids = sorted(
            ticket.doc_id for ticket, _ in self.newest if not is_blank(ticket.text)
        )
        for index, doc_id in enumerate(latest_ids):
            resolved = spans.resolve_overlaps(
                findings[doc_id], self.tickets[doc_id].text
            )
            entities = " ".join(
                f"{start}:{end}:{label}" for start, end, label, *_ in resolved
            )
            yield doc_id, f"draft-{index // per_file}.json", index % per_file, entities

    def index_account_mentions(self):
        accounts = defaultdict(set)
        for row in self.rows("user_accounts"):
            for column in ("username", "email", "full_name"):
                if row[column] is not None and not is_blank(row["username"]):
                    accounts[column, row[column].lower()].add(row["username"].lower())
        columns = {
            "USERNAME": "username",
            "EMAIL_ADDRESS": "email",
            "PERSON": "full_name",
            "CLIENT_NAME": "full_name",
        }
        mentions = defaultdict(lambda: defaultdict(set))
        for doc_id, start, end, entity_type, _, matched, _ in self.analyze_tickets():
            column = columns.get(entity_type)
            for account in accounts[
                column,
                (matched.replace("?", "") if column == "email" else matched).lower(),
            ]:
                mentions[account, doc_id][column].add((start, end))
        for ticket in self.tickets.values():
            for account in accounts["username", (ticket.requester or "").lower()]:
                mentions[account, ticket.doc_id]["requester"].add(True)
        return [
            (
                *key,
                bool(matches["requester"]),
                *(
                    len(matches[column])
                    for column in ("username", "email", "full_name")
                ),
            )
            for key, matches in mentions.items()
        ]

    def refresh_anonymized_archive(self):
        candidates = group_by_key(row[:2] for row in self.dictionary_gap_report())
        refreshed = TicketQueries(
            self.folder,
            user_accounts=[
                {"username": name, "full_name": None} for name in candidates["username"]
            ],
            companies=[{"company": name} for name in candidates["company"]],
        )
        previous = {row[0]: row for row in self.anonymize_tickets()}
        return [
            (
                doc_id,
                text != previous[doc_id][3],
                previous[doc_id][2],
                redacted_chars,
                text,
            )
            for doc_id, _, redacted_chars, text in refreshed.anonymize_tickets()
        ]

    def analyze_entity_subset(self):
        return [
            row[:6] for row in self.analyze_tickets() if row[3] in TECHNICAL_SECRETS
        ]

    def tokenize_tickets(self):
        return self.per_ticket(
            lambda ticket: [(i, *token) for i, token in enumerate(tokens(ticket.text))]
        )

    def split_sentences(self):
        return self.per_ticket(
            lambda ticket: [
                (
                    i,
                    words[0].start,
                    words[-1].end,
                    len(words),
                    ticket.text[words[0].start : words[-1].end],
                )
                for i, words in enumerate(sentences(ticket.text))
            ]
        )

    def unknown_token_counts(self):
        doc_ids = group_by_key(
            (row[4].lower(), row[0]) for row in self.tokenize_tickets()
        )
        oov_words = [
            word
            for word in doc_ids
            if word not in self.words["vocabulary"] and any(map(str.isalpha, word))
        ]
        return [
            (word, len(doc_ids[word]), len(set(doc_ids[word]))) for word in oov_words
        ]

    def keep_longest_spans(self):
        return [
            (doc_id, *span)
            for doc_id, doc_spans in self.usable.items()
            for span in spans.keep_longest(doc_spans)
        ]

    def expand_spans_to_tokens(self):
        def align_to_tokens(ticket):
            words = tokens(ticket.text)
            for start, end, entity_type in {span[:3] for span in self.guesses(ticket)}:
                if indices := overlapping_token_indices(words, start, end):
                    low = words[indices[0]].start
                    high = words[indices[-1]].end
                    yield start, end, entity_type, indices[0], indices[
                        -1
                    ], low, high, ticket.text[low:high]

        return self.per_ticket(align_to_tokens)

    def replace_spans(self):
        ticket_spans = [
            (t, spans.resolve_overlaps(self.guesses(t), t.text))
            for t in self.tickets.values()
        ]
        return [
            (t.doc_id, len(pii), len(covered(pii)), spans.replace(t.text, pii))
            for t, pii in ticket_spans
        ]

    def anonymized_html_preview(self):
        escapes = str.maketrans({"<": "&lt;", ">": "&gt;", "\n": "<br>"})
        return [
            (doc_id, text and text.translate(escapes))
            for doc_id, _, _, text in self.replace_spans()
        ]

    def anonymize_tickets(self):
        return [
            (t.doc_id, len(pii), len(covered(pii)), spans.replace(t.text, pii))
            for t, pii in self.hidden
        ]

    def highlight_findings(self):
        for ticket, resolved in self.hidden:
            characters = [
                html.escape(char, quote=False).replace("\n", "<br>")
                for char in ticket.text or ""
            ]
            for start, end, entity_type, _ in resolved:
                characters[start] = "<mark>" + characters[start]
                characters[end - 1] += f" <small>{entity_type}</small></mark>"
            yield ticket.doc_id, ticket.text and "".join(characters)

    def anonymize_ticket_files(self):
        return [
            (
                (t.path, t.doc_id, None, "missing", 0, None)
                if t.text is None
                else (
                    t.path,
                    t.doc_id,
                    out_path(t.path),
                    "written",
                    len(resolved),
                    spans.replace(t.text, resolved),
                )
            )
            for t, resolved in self.newest
        ]

    def upsert_anonymized_tickets(self):
        return [
            (t.path, t.doc_id, t.modified_at, spans.replace(t.text, resolved))
            for t, resolved in self.newest
        ]

    def anonymize_documents(self):
        detectors = [
            "detect_emails",
            "detect_phones",
            "detect_ssns",
            "detect_ip_addresses",
            "detect_name_number_ids",
        ]
        for row in self.rows("documents"):
            resolved = spans.resolve_overlaps(
                [span for span, _ in self.positive(row["text"], detectors)], row["text"]
            )
            yield row["doc_id"], len(resolved), spans.replace(row["text"], resolved)

    def pii_profile_by_queue(self):
        queue_sizes = Counter(ticket.queue for ticket in self.tickets.values())
        groups = group_by_key(
            ((t.queue, span[2]), (t.doc_id, span[1] - span[0]))
            for t, resolved in self.hidden
            for span in resolved
        )
        for (queue, entity_type), findings in groups.items():
            n_docs = len(dict(findings))
            yield queue, entity_type, len(findings), sum(
                n for _, n in findings
            ), n_docs, n_docs / queue_sizes[queue]

    def pii_exposure_by_requester(self):
        for requester, group in group_by_key(
            (pair[0].requester, pair) for pair in self.hidden
        ).items():
            values = [
                (kind, t.text[start:end].lower())
                for t, pii in group
                for start, end, kind, _ in pii
            ]
            ratio = safe_divide(
                sum(len(covered(pii)) for _, pii in group),
                sum(len(t.text or "") for t, _ in group),
            )
            yield requester, len(group), sum(bool(pii) for _, pii in group), len(
                values
            ), len(set(values)), ratio

    def residual_leak_scan(self):
        for ticket, resolved in self.hidden:
            redacted = covered(resolved)
            for value in {
                ticket.text[start:end]
                for start, end, *_ in resolved
                if end - start >= 4
            }:
                starts = [
                    m.start()
                    for m in re.finditer(
                        rf"(?<![^\W_])(?={re.escape(value)}(?![^\W_]))", ticket.text
                    )
                ]
                if leaks := [
                    start
                    for start in starts
                    if redacted.isdisjoint(range(start, start + len(value)))
                ]:
                    yield ticket.doc_id, value, len(leaks), leaks[0]

    def url_host_report(self):
        secret_urls = {
            row[:2] for row in self.detect("detect_urls") if row[3] == "SECRET_URL_IP"
        }
        for host, urls in group_by_key(
            (row[4], row) for row in self.extract_urls()
        ).items():
            n_secret = sum(row[:2] in secret_urls for row in urls)
            n_distinct_urls = len({row[3] for row in urls})
            n_tickets = len({row[0] for row in urls})
            yield host, len(urls), n_secret, n_distinct_urls, n_tickets, n_secret / len(
                urls
            )

    def dictionary_gap_report(self):
        accounts = {
            (row["username"] or "").lower() for row in self.rows("user_accounts")
        }
        known_company_spans = group_by_key(
            (row[0], row[1:3]) for row in self.detect("detect_company_names")
        )
        gaps = [
            ("username", row)
            for row in self.detect("detect_poster_usernames")
            if row[5].lower() not in accounts
        ]
        for row in self.detect("detect_company_suffixes"):
            if not any(
                spans.overlap(row[1:3], other) for other in known_company_spans[row[0]]
            ):
                gaps.append(("company", row))
        groups = group_by_key(
            ((kind, re.sub(r"\A[\W_]+|[\W_]+\Z", "", row[5].lower())), row[0])
            for kind, row in gaps
        )
        return [
            (
                kind,
                candidate,
                len(ids),
                len(set(ids)),
                max(self.tickets[doc_id].modified_at for doc_id in ids),
            )
            for (kind, candidate), ids in groups.items()
            if candidate
        ]

    def frequent_pii_values(self):
        for entity_type, values in group_by_key(
            (row[3], row[5].lower()) for row in self.analyze_tickets()
        ).items():
            frequent = [
                pair for pair in Counter(values).items() if pair[1] * 100 >= len(values)
            ]
            yield from (
                (entity_type, value, mentions, len(values))
                for value, mentions in frequent
            )

    def anonymize_stream(self):
        for t in self.tickets.values():
            resolved = self.settled(t.text)
            yield t.doc_id, None if t.text is None else out_path(t.path), len(
                resolved
            ), spans.replace(t.text, resolved)

    def stream_daily_pii_counts(self):
        findings = [
            row
            for name in ("detect_emails", "detect_phones", "detect_ssns")
            for row in self.detect(name)
        ]
        groups = group_by_key(
            ((self.tickets[row[0]].modified_at.date(), row[3]), row[0])
            for row in findings
        )
        return [(*key, len(ids), len(set(ids))) for key, ids in groups.items()]

    def stream_secret_alerts(self):
        findings = [
            (self.tickets[row[0]], row)
            for name in ("detect_passcodes", "detect_ssns")
            for row in self.detect(name)
        ]
        groups = group_by_key(
            ((t.path, row[3], row[5]), (t.modified_at, t.doc_id, row[1]))
            for t, row in findings
        )
        for (path, entity_type, _), occurrences in groups.items():
            first_seen, doc_id, start = min(occurrences)
            yield path, entity_type, doc_id, start, first_seen, len(
                {occurrence[1] for occurrence in occurrences}
            )


class FileQueries(Tables):
    """Queries over bulk exports, annotation files and dictionary files."""

    def split_thread_files(self):
        for row in self.rows("thread_files"):
            segments = (row["content"] or "").split("<new_ticket>")
            for index, segment in enumerate(segments):
                if not is_blank(segment):
                    yield row["file_name"], index, len(
                        "<new_ticket>".join([*segments[:index], ""])
                    ), segment

    def anonymize_thread_files(self):
        for row in self.rows("thread_files"):
            segments = (row["content"] or "").split("<new_ticket>")
            resolved = [self.settled(segment) for segment in segments]
            content = row["content"] and "<new_ticket>".join(
                map(spans.replace, segments, resolved)
            )
            yield row["file_name"], sum(
                not is_blank(segment) for segment in segments
            ), sum(map(len, resolved)), content

    @cached_property
    def imported(self):
        files = sorted(self.rows("annotation_files"), key=lambda row: row["file_name"])
        return [
            (row, *sample)
            for row in files
            for sample in annotations.parse_samples(row["content"])
        ]

    def read_annotations(self):
        for sample_id, (row, index, text, entities) in enumerate(self.imported):
            serialized = " ".join(
                "{start_pos}:{end_pos}:{label}".format(**entity) for entity in entities
            )
            yield sample_id, row["file_name"], index, text, serialized

    def import_annotations(self):
        splits = {
            row["sample_id"]: row["split_name"] for row in self.rows("split_manifest")
        }
        existing_counts = {
            row["sample_id"]: len(row["entities"] or [])
            for row in self.rows("annotated_tickets")
        }
        next_id = max([*splits, *existing_counts], default=-1) + 1
        return [
            (n, None, None, count, splits.get(n))
            for n, count in existing_counts.items()
        ] + [
            (next_id + n, file["file_name"], index, len(entities), None)
            for n, (file, index, _, entities) in enumerate(self.imported)
        ]

    def convert_annotations(self):
        """Yield the converted samples, omitting the split because it is assigned at random."""
        for sample_id, (row, index, text, entities) in enumerate(self.imported):
            valid = [
                "{}:{}:{}".format(*span["bounds"], span["label"])
                for span in annotations.kept(text, entities)
            ]
            yield sample_id, row["file_name"], index, len(tokens(text)), " ".join(
                valid
            ), len(entities) - len(valid)

    def stream_annotation_intake(self):
        groups = group_by_key(
            (entity["label"], (row["saved_at"], row["file_name"], index))
            for row, index, _, entities in self.imported
            for entity in entities
        )
        return [
            (label, len(g), len(set(g)), len({row[1] for row in g}), max(g)[0])
            for label, g in groups.items()
        ]

    def load_dictionaries(self):
        allowlist = self.words["allow_user"] | self.words["common_word"]
        entries = [
            ("username", row["username"])
            for row in self.rows("user_accounts")
            if row["username"] not in allowlist
        ]
        entries += [("company", row["company"]) for row in self.rows("companies")]
        entries += [("project", row["project_code"]) for row in self.rows("projects")]
        entries += [
            (row["kind"], row["entry"])
            for row in self.rows("word_lists")
            if row["kind"] in ("tld", "file_ext")
        ]
        return [
            (kind, entry, entry.lower(), n)
            for (kind, entry), n in Counter(entries).items()
            if not is_blank(entry)
        ]


class SampleQueries(Tables):
    """Queries over the annotated tickets."""

    @cached_property
    def samples(self):
        """The non-blank samples, with their tokens, gold spans and tags."""
        samples = []
        for row in self.rows("annotated_tickets"):
            if not is_blank(row["text"]):
                words, gold = tokens(row["text"]), annotations.kept(
                    row["text"], row["entities"]
                )
                labels = {
                    index: span["label"] for span in gold for index in span["places"]
                }
                tags = [labels.get(index, "O") for index in range(len(words))]
                samples.append(
                    SimpleNamespace(
                        id=row["sample_id"],
                        text=row["text"],
                        tokens=words,
                        gold=gold,
                        tags=tags,
                    )
                )
        return samples

    @cached_property
    def claims(self):
        """The ``(span, detector)`` pairs overlapping each token, keyed by sample ID and token index."""
        return group_by_key(
            ((sample.id, index), (span, detector))
            for sample in self.samples
            for span, detector in self.positive(sample.text)
            for index in overlapping_token_indices(sample.tokens, *span[:2])
        )

    @cached_property
    def gold_tokens(self):
        return {
            (sample.id, index)
            for sample in self.samples
            for index, tag in enumerate(sample.tags)
            if tag != "O"
        }

    def flagged_by(self, detector):
        return {
            token
            for token, findings in self.claims.items()
            if any(name == detector for _, name in findings)
        }

    def predictions(self, sample):
        def predict_tag(index):
            findings = self.claims.get((sample.id, index), [])
            entity_type = min(
                [(-s[3], s[0] - s[1], s[2]) for s, _ in findings], default=(0, 0, "O")
            )[2]
            return "LOCATION" if entity_type == "ADDRESS" else entity_type

        return [predict_tag(index) for index in range(len(sample.tokens))]

    def normalize_gold_spans(self):
        for row in self.rows("annotated_tickets"):
            for span in annotations.kept(row["text"], row["entities"]):
                yield row["sample_id"], *span["bounds"], span["label"], row["text"][
                    slice(*span["bounds"])
                ]

    def audit_annotations(self):
        for row in self.rows("annotated_tickets"):
            for result in annotations.clean_labels(row["text"], row["entities"]):
                yield row["sample_id"], *map(
                    result.get,
                    ("index", "label", "outcome", "clamped", "trimmed", "snapped"),
                )

    def gold_token_tags(self):
        for sample in self.samples:
            for index, (token, tag) in enumerate(zip(sample.tokens, sample.tags)):
                yield sample.id, index, token.text, tag, LABEL_MAPPING.get(tag, tag)

    def gold_tag_counts(self):
        for stage, column in (("annotated", 3), ("aligned", 4)):
            ids_by_tag = group_by_key(
                (row[column], row[0]) for row in self.gold_token_tags()
            )
            for rank, tag in enumerate(
                sorted(ids_by_tag, key=lambda tag: (-len(ids_by_tag[tag]), tag)),
                start=1,
            ):
                yield stage, tag, len(ids_by_tag[tag]), len(set(ids_by_tag[tag])), rank

    def token_features(self):
        for sample in self.samples:
            forms = [
                (None, None),
                *((token.text.lower(), shape(token.text)) for token in sample.tokens),
                (None, None),
            ]
            for i, (_, _, token) in enumerate(sample.tokens):
                yield sample.id, i, token.lower(), token[0], token[-3:], shape(
                    token
                ), *forms[i], *forms[i + 2]

    def evaluation_tokens(self):
        for sample in self.samples:
            contexts = [
                sample.text[words[0].start : words[-1].end]
                for words in sentences(sample.text)
                for _ in words
            ]
            for i, (token, tag, prediction) in enumerate(
                zip(sample.tokens, sample.tags, self.predictions(sample))
            ):
                yield sample.id, i, token.text, LABEL_MAPPING.get(
                    tag, tag
                ), prediction, contexts[i]

    def evaluate_analyzer(self):
        return [
            (
                len(self.samples),
                *annotations.scores([row[2:5] for row in self.evaluation_tokens()]),
            )
        ]

    def span_level_scores(self):
        counts = defaultdict(Counter)
        for sample in self.samples:
            predicted_tags = self.predictions(sample)
            predicted_spans = annotations.find_label_runs(predicted_tags)
            for label, _, _ in predicted_spans:
                counts[label]["predicted"] += 1
            for span in sample.gold:
                label, indices = (
                    LABEL_MAPPING.get(span["label"], span["label"]),
                    span["places"],
                )
                unflagged = [predicted_tags[index] == "O" for index in indices]
                exact = (label, indices[0], indices[-1]) in predicted_spans
                counts[label].update(
                    gold=1,
                    exact=int(exact),
                    covered=int(not any(unflagged)),
                    missed=int(all(unflagged)),
                )
        for label, n in counts.items():
            f1 = 2 * n["exact"] / (n["gold"] + n["predicted"])
            yield label, n["gold"], n["predicted"], n["exact"], n["covered"], n[
                "missed"
            ], f1

    def detector_contribution(self):
        n_findings = Counter(
            name for sample in self.samples for _, name in self.positive(sample.text)
        )
        for name in DETECTORS:
            flagged = self.flagged_by(name)
            hits = flagged & self.gold_tokens
            exclusive = [
                token
                for token in hits
                if {other for _, other in self.claims[token]} == {name}
            ]
            yield name, n_findings[name], len(flagged), len(hits), len(
                exclusive
            ), safe_divide(len(hits), len(flagged))

    def score_threshold_sweep(self):
        max_scores = {
            token: round(100 * max(span[3] for span, _ in pairs))
            for token, pairs in self.claims.items()
        }
        for threshold in range(0, 101, 5):
            flagged = {
                token for token, percent in max_scores.items() if percent >= threshold
            }
            counts = (
                len(self.gold_tokens),
                len(flagged),
                len(flagged & self.gold_tokens),
            )
            yield threshold, *counts, *pii_scores(*counts)

    def select_detectors(self):
        def f2(flagged):
            return Fraction(
                5 * len(flagged & self.gold_tokens),
                4 * len(self.gold_tokens) + len(flagged) or 1,
            )

        tokens_by_detector, flagged = {
            name: self.flagged_by(name) for name in DETECTORS
        }, set()
        for step in range(1, len(DETECTORS) + 1):
            best = max(
                DETECTORS, key=lambda name: f2(flagged | tokens_by_detector[name])
            )
            if f2(flagged | tokens_by_detector[best]) <= f2(flagged):
                return
            flagged |= tokens_by_detector[best]
            yield step, best, len(flagged), len(flagged & self.gold_tokens), float(
                f2(flagged)
            )


class HelpDesk(TicketQueries, FileQueries, SampleQueries):
    """All reference queries. Each query method returns the expected rows of the query with the same name."""
