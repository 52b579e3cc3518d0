"""Reference implementations of the PII detectors, each written as a loop over a single text."""

import re
from collections import defaultdict

from tests.brute_force.text import (
    find,
    is_blank,
    is_punctuation,
    overlapping_token_indices,
    mask_control_chars,
    tokens,
)

OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"
EMAIL = r"\b[\w.%+-]+@[\w-]+(?:\.[\w-]+)+\b"
URL = r"""\b(?ai:https?://)?((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})\b(?::[0-9]+)?([/?#][^\s<>"]*)?"""
CAMPUS_ADDRESS = (
    r"\b[0-9]{1,5}\s+[\w .'-]+?\s*,?\s*(?ai:mail)\s+(?ai:stop)\s+[A-Za-z0-9]{1,6}\b"
)
STREET_ADDRESS = (
    r"\b[0-9]{1,6}\s+[A-Za-z0-9 .'-]+?(?:,?\s*|)[A-Za-z .'-]+\s*,?\s*[A-Za-z]{2}\s+[0-9]{5}(?:-[0-9]{4})?"
    r"(?:\s+(?ai:usa)|\s+(?ai:united)\s+(?ai:states))?\b"
)
COMPANY_SUFFIXES = {"inc", "llc", "co", "ltd"}
HEADER = ["(", "Additional", "comments", ")"]


def trim_token(token):
    return re.sub(r"\A[^A-Za-z0-9]+|[^A-Za-z0-9]+\Z", "", token)


def normalize_token(token):
    return re.sub("[^A-Za-z0-9]", "", token).lower()


class Dictionaries:
    """Lookup dictionaries for the detectors, built from dict-like rows."""

    def __init__(self, word_lists, user_accounts=(), companies=(), projects=()):
        self.words = defaultdict(set)
        for row in word_lists:
            self.words[row["kind"]].add(row["entry"])
        account_usernames = {
            row["username"] for row in user_accounts if not is_blank(row["username"])
        }
        self.usernames = (
            account_usernames - self.words["allow_user"] - self.words["common_word"]
        )
        self.lower_usernames = {name.lower() for name in self.usernames}
        self.names = defaultdict(list)
        self.companies = defaultdict(list)
        for row in user_accounts:
            name = [
                token.text.lower()
                for token in tokens(row["full_name"])
                if not is_blank(token.text)
            ]
            if len(name) > 1:
                self.names[name[0]].append(name)
        for row in companies:
            keys = [
                normalize_token(word)
                for word in mask_control_chars(row["company"]).split()
            ]
            if keys and keys[0]:
                self.companies[keys[0]].append(keys)
        codes = {
            row["project_code"] for row in projects if not is_blank(row["project_code"])
        }
        self.codes = codes | {code.lower() for code in codes}


class TextDetectors:
    """Detectors for a single text. Each ``detect_`` method yields ``(start, end, entity_type, score)``."""

    def __init__(self, text, lists):
        self.text = text or ""
        self.lists = lists
        self.words = lists.words
        self.tokens = tokens(text)
        self.strings = [token.text for token in self.tokens]
        self.between_spaces = find(r"\S+", text)

    def findings(self, detector_name):
        max_scores = {}
        for start, end, entity_type, score in getattr(self, detector_name)():
            max_scores[start, end, entity_type] = max(
                score, max_scores.get((start, end, entity_type), 0.0)
            )
        return [(*span, score) for span, score in max_scores.items()]

    def cue(self, start, end, context_words):
        token_indices = overlapping_token_indices(self.tokens, start, end)
        window = map(
            str.lower,
            self.strings[max(0, token_indices[0] - 10) : token_indices[-1] + 11],
        )
        return next((token for token in window if token in context_words), None)

    def near(self, start, end, context_words):
        return self.cue(start, end, context_words) is not None

    def word_at(self, position):
        return next(
            word for word in self.between_spaces if word.start <= position < word.end
        )

    def previous(self, i):
        return self.strings[i - 1] if i else ""

    def detect_known_usernames(self):
        context_words = {"user", "users", "username", "usernames", "finger", "/"}
        for i, (start, end, token) in enumerate(self.tokens):
            if trim_token(token).lower() in self.lists.lower_usernames:
                if token.lower() not in self.words["vocabulary"]:
                    score = 0.8
                elif (
                    self.previous(i).lower()
                    in context_words | self.lists.lower_usernames
                ):
                    score = 0.5
                else:
                    score = 0.9 if self.strings[i + 1 : i + 5] == HEADER else 0.0
                yield start, end, "USERNAME", score

    def detect_poster_usernames(self):
        for i, (start, end, token) in enumerate(self.tokens):
            is_unknown_user = (
                "@" not in trim_token(token)
                and trim_token(token).lower() not in self.lists.lower_usernames
            )
            if (
                self.previous(i) == "-"
                and self.strings[i + 1 : i + 5] == HEADER
                and is_unknown_user
            ):
                yield start, end, "USERNAME", 0.9

    def detect_embedded_usernames(self):
        for start, _, token in self.tokens:
            if re.search("[@/]", trim_token(token)) and not any(
                email in trim_token(token) for email in self.words["allow_email"]
            ):
                for segment in find("[^@/]+", token):
                    if segment.text in self.lists.usernames:
                        yield start + segment.start, start + segment.end, "USERNAME", 0.7

    def detect_name_number_ids(self):
        for start, end, token in self.tokens:
            if re.search(r"\b[a-zA-Z]{2,}\.[0-9]+\b", trim_token(token)):
                yield start, end, "USERNAME", 0.5

    def detect_social_handles(self):
        for i, token in enumerate(self.strings):
            if trim_token(token).lower() in ("linkedin", "twitter", "bluesky"):
                handles = [
                    candidate
                    for candidate in self.tokens[i + 1 : i + 6]
                    if candidate.text.startswith("@")
                ]
                for start, end, _ in handles[:1]:
                    yield start, end, "USERNAME", 0.7

    def detect_account_names(self):
        lower_tokens = [token.lower() for token in self.strings]
        for i, token in enumerate(lower_tokens):
            for name in self.lists.names.get(token, ()):
                if lower_tokens[i : i + len(name)] == name:
                    yield self.tokens[i].start, self.tokens[
                        i + len(name) - 1
                    ].end, "PERSON", 0.85

    def detect_project_codes(self):
        for start, end, token in self.tokens:
            if any(
                token[low:high] in self.lists.codes
                for high in range(len(token) + 1)
                for low in range(high)
            ):
                yield start, end, "PROJECT_NUMBER", 0.7

    def detect_company_names(self):
        keys = [normalize_token(token) for token in self.strings]
        for i, first_key in enumerate(keys):
            for company in self.lists.companies.get(first_key, ()):
                prefix_len = max(
                    n for n in range(len(company) + 1) if keys[i : i + n] == company[:n]
                )
                if (
                    prefix_len == len(company)
                    or company[prefix_len] in COMPANY_SUFFIXES
                ):
                    score = 0.9 if prefix_len == len(company) else 0.8
                    yield self.tokens[i].start, self.tokens[
                        i + prefix_len - 1
                    ].end, "CLIENT_COMPANY_NAME", score

    def detect_company_suffixes(self):
        for i, (_, end, token) in enumerate(self.tokens):
            if token.lower().rstrip(".") in COMPANY_SUFFIXES:
                boundaries = [
                    j
                    for j, word in enumerate(self.strings[:i])
                    if not (word.istitle() or is_punctuation(word))
                ]
                first_index = max(boundaries, default=-1) + 1
                if any(word.istitle() for word in self.strings[first_index:i]):
                    yield self.tokens[
                        first_index
                    ].start, end, "CLIENT_COMPANY_NAME", 0.5

    def detect_emails(self):
        for start, end, address in find(EMAIL, self.text):
            address = address.lower()
            if (
                address.rsplit(".", 1)[1] in self.words["tld"]
                and address not in self.words["allow_email"]
            ):
                yield start, end, "EMAIL_ADDRESS", 1.0

    def detect_defanged_emails(self):
        pattern = r"\b[A-Za-z0-9._%+-]+(?:\?[A-Za-z0-9._%+-]+)*@(?:\?[A-Za-z0-9-]+)+(?:\.(?:\?[A-Za-z0-9-]+)+)+\b"
        for start, end, address in find(pattern, self.text):
            if address.lower() not in self.words["allow_email"]:
                yield start, end, "EMAIL_ADDRESS", (
                    0.95 if self.near(start, end, ("email", "contact", "mail")) else 0.6
                )

    def detect_phones(self):
        pattern = (
            r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
            r"|\+[2-9](?:[ -]?[0-9]){7,14})(?!\w)"
        )
        for start, end, number in find(pattern, self.text):
            is_allowlisted = any(
                allowed in re.sub("[^0-9]", "", number)
                for allowed in self.words["allow_phone"]
            )
            is_unix_timestamp = (
                re.match("[0-9]{10}", number)
                and 1420070400 <= int(number[:10]) <= 1924991999
            )
            if not (
                is_allowlisted
                or is_unix_timestamp
                or re.search("[0-9]:[0-9]", self.word_at(start).text)
            ):
                yield start, end, "PHONE_NUMBER", 0.4

    def addresses(self, pattern):
        allowlist = [address.lower() for address in self.words["allow_address"]]
        return [
            match
            for match in find(pattern, self.text)
            if not any(allowed in match.text.lower() for allowed in allowlist)
        ]

    def detect_postal_addresses(self):
        for pattern in (CAMPUS_ADDRESS, STREET_ADDRESS, r"(?ai:box)\s[0-9]{3,6}"):
            for start, end, _ in self.addresses(pattern):
                yield start, end, "ADDRESS", 0.7

    def address_blocks(self):
        for campus in self.addresses(CAMPUS_ADDRESS):
            for street in [
                street
                for street in self.addresses(STREET_ADDRESS)
                if street.start >= campus.end
            ][:1]:
                if self.text[campus.end : street.start].count("\n") <= 2:
                    yield campus.start, street.end, "ADDRESS", 0.7

    def detect_ip_addresses(self):
        for pattern in (
            rf"\b{OCTET}(?:\.{OCTET}){{3}}\b",
            r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
        ):
            for start, end, _ in find(pattern, self.text):
                yield start, end, "SECRET_URL_IP", (
                    0.95 if self.near(start, end, ("ip", "ipv4", "ipv6")) else 0.6
                )

    def detect_defanged_ips(self):
        for start, end, _ in find(rf"\b{OCTET}(?:\.\??{OCTET}){{3}}\b", self.text):
            yield start, end, "SECRET_URL_IP", (
                0.95 if self.near(start, end, ("ip", "ipv4")) else 0.6
            )

    def detect_ports(self):
        for start, end, match in find(r":\s*[0-9]{1,5}\b", self.text):
            word = self.word_at(start)
            follows_filename = (
                self.text[word.start : start].split(".")[-1].lower()
                in self.words["file_ext"]
            )
            if (
                int(match[1:]) <= 65535
                and not re.search("[0-9]:[0-9]", word.text)
                and not follows_filename
            ):
                yield start + 1, end, "PORT_NUMBER", 0.25
        for i, (start, end, token) in enumerate(self.tokens):
            if (
                re.fullmatch("[0-9]+", token)
                and int(token) <= 65535
                and self.previous(i).lower() in ("on", "port")
            ):
                yield start, end, "PORT_NUMBER", 0.25

    def detect_passcodes(self):
        for start, end, token in self.tokens:
            is_unknown_word = (
                token != "ABAQUS" and token.lower() not in self.words["vocabulary"]
            )
            matches_format = re.fullmatch("[A-Z2-9]{6}|[0-9]{6}", token)
            if (
                matches_format
                and is_unknown_word
                and self.near(start, end, ("access", "code", "passcode"))
            ):
                yield start, end, "PASSWORD_CODE", 0.4

    def detect_ssns(self):
        for start, end, number in find(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", self.text):
            area, group, serial = map(int, number.split("-"))
            if 0 < area < 900 and area != 666 and group and serial:
                yield start, end, "US_SSN", 0.5

    def detect_hex_fingerprints(self):
        context_words = "fingerprint fp ssh host hostkey pubkey public key auth verify known_hosts sha1 sha256 md5 rsa".split()
        for colon_count in (15, 19, 31):
            for start, end, _ in find(
                rf"\b(?:[A-Fa-f0-9]{{2}}:){{{colon_count}}}[A-Fa-f0-9]{{2}}\b",
                self.text,
            ):
                span_tokens = {
                    self.strings[i].lower()
                    for i in overlapping_token_indices(self.tokens, start, end)
                }
                score = (
                    0.35
                    + 0.25 * self.near(start, end, context_words)
                    + 0.1 * bool(span_tokens - self.words["vocabulary"])
                )
                yield start, end, "HEX_FINGERPRINT", round(score, 2)

    def urls(self):
        """Yield ``(start, end, url, host, tld, path)`` for each URL in the text."""
        for start, _, candidate in find(URL, self.text):
            url = candidate.rstrip(".,;:!?)'")
            parts = re.match(URL.removeprefix(r"\b"), mask_control_chars(url))
            host, path = (
                parts[1].lower(),
                re.split("[?#]", url[parts.start(2) :] if parts[2] else "")[0],
            )
            tld = host.rsplit(".", 1)[1]
            is_filename = not path and tld in self.words["file_ext"]
            if (
                tld in self.words["tld"]
                and not is_filename
                and not re.search(EMAIL, self.word_at(start).text)
            ):
                yield start, start + len(url), url, host, tld, path

    def detect_urls(self):
        pii_detectors = set(DETECTORS) - {
            "detect_urls",
            "detect_ports",
            "detect_ip_addresses",
            "detect_defanged_ips",
        }
        home_hosts = self.words["home_host"]
        for start, end, url, *_ in self.urls():
            url_scanner = TextDetectors(url, self.lists)
            if any(
                score > 0
                for name in pii_detectors
                for *_, score in url_scanner.findings(name)
            ):
                yield start, end, "SECRET_URL_IP", 0.9
                continue
            if any(host in url for host in home_hosts):
                submission_patterns = [
                    rf"https://www\.{re.escape(host)}/node/[0-9]+/submission/[0-9]+"
                    for host in home_hosts
                ]
                is_secret = any(
                    re.search(pattern, url) for pattern in submission_patterns
                )
            else:
                is_secret = "personal" in url or "pwd" in url
            score = 0.6 if re.match("(?i)https?://", url) else 0.5
            yield start, end, "SECRET_URL_IP" if is_secret else "PUBLIC_URL_IP", score


DETECTORS = sorted(name for name in vars(TextDetectors) if name.startswith("detect_"))
