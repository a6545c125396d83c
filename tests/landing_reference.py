"""A sequential CSV reading of landed lines, used to check the distributed parser."""

WIDTH = {"stock_prices": 9, "stat": 12, "tickers_summary": 10}


def split_records(text):
    """Yield (first line number, record text, unterminated) for one file's LF-joined text."""
    line, start, buf, inside = 1, 1, [], False
    for ch in text:
        if ch == "\n" and not inside:
            yield start, "".join(buf), False
            line += 1
            start, buf = line, []
            continue
        if ch == "\n":
            line += 1
        if ch == '"':
            inside = not inside
        buf.append(ch)
    yield start, "".join(buf), inside


def split_fields(record):
    fields, cur, inside, i = [], [], False, 0
    quoted = False
    while i < len(record):
        ch = record[i]
        if inside:
            if ch == '"' and i + 1 < len(record) and record[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                inside = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            inside, quoted = True, True
        elif ch == ",":
            fields.append("".join(cur) or None)
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur) or None)
    return fields


def parse(lines):
    """lines: iterable of (file_path, line_no, line) -> list of dicts per data record."""
    files = {}
    for path, no, line in lines:
        files.setdefault(path, []).append((no, line[:-1] if line.endswith("\r") else line))
    out = []
    for path, ls in files.items():
        ls.sort()
        text = "\n".join(t for _, t in ls)
        prefix, batch = path.split("/")[-3], path.split("/")[-2]
        first = True
        for no, rec, unterminated in split_records(text):
            if first:
                first = False
                continue
            if rec == "":
                continue
            fields = split_fields(rec)
            reason = None
            if unterminated:
                reason = "unterminated_quote"
            elif len(fields) > WIDTH[prefix]:
                reason = "too_many_fields"
            elif len(fields) < WIDTH[prefix]:
                reason = "too_few_fields"
            out.append(dict(file_path=path, line_no=no, record=rec, prefix=prefix, batch_file=batch + ".csv", fields=fields, reason=reason))
    return out
