"""A slow, line-at-a-time Python model of the log format, used by the tests
as an independent statement of what the Spark operators must return."""

from __future__ import annotations

import json
import re
import unicodedata

_NO_BREAK = {" ", " ", " "}
_CONTROL_WS = {"\t", "\n", "\u000b", "\f", "\r", "\u001c", "\u001d", "\u001e", "\u001f"}


def java_ws(ch: str) -> bool:
    if ch in _CONTROL_WS:
        return True
    return unicodedata.category(ch) in ("Zs", "Zl", "Zp") and ch not in _NO_BREAK


def blank(s: str | None) -> bool:
    return s is None or all(java_ws(c) for c in s)


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def _code(v):
    """Return (ok, value) for an envelope code."""
    if v is None:
        return True, 0
    if isinstance(v, bool):
        return False, 0
    if isinstance(v, int):
        return (-(2**31) <= v < 2**31), v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n < 2**31, n
    return False, 0


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode(raw: str | None, day_dir: str) -> dict | None:
    """Decoded record of one line, or None for a blank line."""
    if raw is None or blank(raw.split("&", 1)[0]):
        return None
    t = raw.replace('\\"', '"').replace("\\\\u003d", "=")
    ip = None
    body = t
    if re.search(r"&[^&]", t, flags=re.S):
        ip = t.rsplit("&", 1)[1]
        body = t[: len(t) - len(ip) - 1]
    day = "20" + day_dir if re.fullmatch(r"\d\d-\d\d-\d\d", day_dir or "") else None
    rec = {"hp_stat_date": day, "raw": raw, "line": None, "send_time": None, "source": 0, "log_type": 0, "ip": ip}
    try:
        obj = json.loads(body)
    except Exception:
        obj = None
    ok_s, source = _code(obj.get("source")) if isinstance(obj, dict) else (False, 0)
    ok_l, log_type = _code(obj.get("logType")) if isinstance(obj, dict) else (False, 0)
    if not (isinstance(obj, dict) and ok_s and ok_l):
        rec["reason"] = "bad_json"
        return rec
    if obj.get("line") is None:
        rec["reason"] = "missing_line"
        return rec
    rec.update(
        line=_text(obj.get("line")),
        send_time=_text(obj.get("sendTime")),
        source=source,
        log_type=log_type,
        ip=ip if ip is not None else _text(obj.get("ipStr")),
        reason=None,
    )
    return rec


def decode_plain(raw: str | None, day_dir: str) -> dict | None:
    """Older format: the whole repaired text is one JSON object; None when undecodable."""
    if raw is None or blank(raw.split("&", 1)[0]):
        return None
    t = raw.replace('\\"', '"').replace("\\\\u003d", "=")
    try:
        obj = json.loads(t)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    ok_s, source = _code(obj.get("source"))
    ok_l, log_type = _code(obj.get("logType"))
    if not (ok_s and ok_l) or obj.get("line") is None:
        return None
    day = "20" + day_dir if re.fullmatch(r"\d\d-\d\d-\d\d", day_dir or "") else None
    return {"hp_stat_date": day, "line": _text(obj["line"]), "source": source, "log_type": log_type}


def first_equals_map(line: str) -> dict:
    out: dict = {}
    for tok in line.split("|"):
        i = tok.find("=")
        if i > 0:
            k, v = jtrim(tok[:i]), jtrim(tok[i + 1 :])
            out.pop(k, None)
            out[k] = v
    return out


def cut_value_entries(line: str) -> list[tuple[str, str]]:
    out = []
    for tok in line.split("|"):
        if re.search(r"=[^=]", tok, flags=re.S):
            parts = tok.split("=")
            out.append((jtrim(parts[0]), jtrim(parts[1])))
    return out


def cut_value_map(line: str, filled: bool = False) -> dict:
    out: dict = {}
    for k, v in cut_value_entries(line):
        if filled and blank(v):
            continue
        out.pop(k, None)
        out[k] = v
    return out


def routes(rec: dict) -> list[str]:
    line, lt, src = rec["line"], rec["log_type"], rec["source"]
    r = []
    if line.find("application=browser") > 0:
        r.append("pc_web")
    if "application=web" in line:
        r.append("phone_web")
    if lt == 1:
        r.append("visit")
    if lt == 2 and src in (1, 2):
        r.append("phone_client")
    if lt == 2 and src == 4:
        r.append("pc_client")
    if lt == 2 and src == 3:
        r.append("client_web")
    return r


def strict_int(s: str, bits: int = 32):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def time_login(access_time: str):
    secs = 0 if access_time == "" else strict_int(access_time, 64)
    if secs is None or abs(secs) > 9_000_000_000_000:
        return None
    days, sod = divmod(secs + 8 * 3600, 86400)
    y, mo, d = civil_from_days(days)
    return f"{y:04d}-{mo:02d}-{d:02d} {sod // 3600:02d}:{sod % 3600 // 60:02d}:{sod % 60:02d}"


def civil_from_days(z: int) -> tuple[int, int, int]:
    """Proleptic Gregorian (year, month, day) of a day number since 1970-01-01."""
    z += 719468
    era = z // 146097
    doe = z - era * 146097
    yoe = (doe - doe // 1460 + doe // 36524 - doe // 146096) // 365
    y = yoe + era * 400
    doy = doe - (365 * yoe + yoe // 4 - yoe // 100)
    mp = (5 * doy + 2) // 153
    d = doy - (153 * mp + 2) // 5 + 1
    m = mp + 3 if mp < 10 else mp - 9
    return (y + (m <= 2), m, d)


def user_of(m: dict):
    u = m.get("user_id")
    if u is None or not re.fullmatch(r"[0-9]+", u):
        return None
    n = int(u)
    return n if 1 <= n <= 2147483647 else None
