"""Small landing files written by the tests themselves."""

from __future__ import annotations

import json
import os


def write_lines(path: str, lines: list[str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def write_json_lines(path: str, records: list[dict]) -> str:
    return write_lines(path, [json.dumps(r) for r in records])


def write_json_array(path: str, records: list[dict]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(records, fh, indent=2)
    return path


def session_record(season=2001, rnd=1, constructor="alpha", driver="d1", **fields) -> dict:
    record = {"date": f"{season or 2001}-05-06", "raceName": "north grand prix", "round": rnd,
              "season": season, "url": "http://example.invalid/r", "constructorId": constructor,
              "driverId": driver, "grid": 1, "laps": 50, "number": 7, "points": 25.0,
              "position": 1, "positionText": "1", "status": "Finished"}
    record.update(fields)
    return {k: v for k, v in record.items() if v is not None}


def landing_area(root: str, circuits: list[str] | None = None, races: list[str] | None = None,
                 constructors: list[dict] | None = None, drivers: list[dict] | None = None,
                 results: dict[str, list[dict]] | None = None,
                 sprints: dict[str, list[dict]] | None = None) -> str:
    """A complete landing area; CSV datasets take data lines (header added)."""
    write_lines(os.path.join(root, "circuits.csv"),
                ["circuitId,url,circuitName,lat,long,locality,country"] + (circuits or [
                    '"c1","http://example.invalid/c1","north ring","10.5","20.25","north town","UK"',
                    '"c1","http://example.invalid/c1","north ring","10.5","20.25","north town","UK"',
                    '"c2","http://example.invalid/c2","south ring","n/a","5.5","south town","italy"',
                ]))
    write_lines(os.path.join(root, "races.csv"),
                ["season,round,url,raceName,date,circuitId"] + (races or [
                    '2001,1,"http://example.invalid/r1","north grand prix",2001-05-06,"c1"',
                    '2001,2,"http://example.invalid/r2","SOUTH grand prix",2001-06-10,"c2"',
                    '2001,3,"http://example.invalid/r3","lost grand prix",2001-07-01,"c9"',
                ]))
    write_json_lines(os.path.join(root, "constructors.json"), constructors or [
        {"constructorId": "alpha", "name": "Alpha Racing", "nationality": "british",
         "url": "http://example.invalid/t/alpha"},
        {"constructorId": "beta", "name": "beta corse", "nationality": "Atlantean",
         "url": "http://example.invalid/t/beta"},
    ])
    write_json_lines(os.path.join(root, "drivers.json"), drivers or [
        {"driverId": "d1", "name": {"givenName": "ann", "familyName": "o'neil"},
         "dateOfBirth": "1980-02-29", "nationality": "Argentine-Italian"},
        {"driverId": "d2", "name": {"givenName": "bo"}, "dateOfBirth": "1979-01-01",
         "nationality": " British"},
    ])
    for rel, records in (results or {"results/a.json": [
            session_record(driver="d1"), session_record(driver="d2", position=2, positionText="2",
                                                        points=18.0, grid=2)],
            "results/b.json": [session_record(rnd=2, driver="d1", position=None,
                                              positionText="R", points=0.0, status="Engine")]}).items():
        write_json_lines(os.path.join(root, rel), records)
    for rel, records in (sprints or {"sprints/s1.json": [
            session_record(driver="d1", points=8.0), session_record(driver="d2", points=None)]}).items():
        write_json_array(os.path.join(root, rel), records)
    return root
