"""A tiny hand-checked snapshot of every raw table, as CSV text in the snapshot dialect.

All rows are made up for the tests. Headers use mixed case and circuits
carries an extra column, to exercise binding by name.
"""

from __future__ import annotations

import os

GOLDEN_CSV = {
    "circuits": (
        "circuitId,circuitRef,name,location,country,lat,lng,extra,alt,url\n"
        '1,"harbour","Harbour ""Ring"", East","São Vento","Atlantis",-12.5,40.25,10,\\N,"u/c1"\n'
    ),
    "constructor_results": "constructorResultsId,raceId,constructorId,points,status\n1,1,1,4.5,\\N\n",
    "constructor_standings": (
        "constructorStandingsId,raceId,constructorId,points,position,positionText,wins\n2,2,2,40,1,\"1\",1\n"
    ),
    "constructors": (
        "constructorId,constructorRef,name,nationality,url\n"
        '1,"comet","Comet","Atlantean","u/t1"\n2,"zephyr","Zephyr","Lemurian","u/t2"\n'
    ),
    "driver_standings": "driverStandingsId,raceId,driverId,points,position,positionText,wins\n1,2,1,28,1,\"1\",1\n",
    "drivers": (
        "driverId,driverRef,number,code,forename,surname,dob,nationality,url\n"
        '1,"ada",7,"STO","Ada","Stone","1990-01-07","Lemurian","u/d1"\n'
        '2,"bo",\\N,\\N,"Bo","Reed","1896-12-28","Atlantean","u/d2"\n'
        '3,"cy",\\N,\\N,\\N,"Vale","2000-02-29","Atlantean",\n'
    ),
    "lap_times": 'raceId,driverId,lap,position,time,milliseconds\n2,1,1,1,"1:30.500",90500\n2,1,2,1,"1:29.250",89250\n',
    "pit_stops": (
        "raceId,driverId,stop,lap,time,duration,milliseconds\n"
        '2,1,1,1,"02:31:40","26.898",26898\n2,1,2,2,"00:05:00","16:44.718",1004718\n'
    ),
    "qualifying": 'qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3\n1,2,1,2,1,2,"1:28.100","1:27.900",\\N\n',
    "races": (
        "raceId,year,round,circuitId,name,date,time,url,fp1_date,fp1_time,fp2_date,fp2_time,fp3_date,fp3_time,"
        "quali_date,quali_time,sprint_date,sprint_time\n"
        '1,1955,1,1,"Old Prix","1955-01-16",\\N,"u/r1",\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N\n'
        '2,2021,1,1,"New Prix","2021-03-28","02:30:00","u/r2","2021-03-26","11:30:00","2021-03-26",\\N,\\N,\\N,'
        '"2021-03-27","15:00:00",\\N,\\N\n'
    ),
    "results": (
        "resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,"
        "milliseconds,fastestLap,rank,fastestLapTime,fastestLapSpeed,statusId\n"
        '1,1,2,1,10,2,\\N,"R",2,1,30,\\N,\\N,\\N,\\N,\\N,\\N,2\n'
        '2,1,2,1,12,1,1,"1",1,3.5,66,"3:00:00.000",10800000,\\N,\\N,\\N,\\N,1\n'
        '3,2,1,2,1,2,1,"1",1,25,56,"1:30:00.000",5400000,2,1,"1:29.250","210.5",1\n'
    ),
    "seasons": 'year,url\n1955,"u/s1"\n2021,"u/s2"\n',
    "sprint_results": (
        "resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,"
        "milliseconds,fastestLap,fastestLapTime,statusId\n"
        '1,2,1,2,1,1,1,"1",1,8,17,"25:38.426",1538426,14,"1:30.013",1\n'
    ),
    "finish_status": 'statusId,status\n1,"Finished"\n2,"Engine"\n',
}

GOLDEN_MEMBERS = {t: ("status.csv" if t == "finish_status" else f"{t}.csv") for t in GOLDEN_CSV}


def write_golden(folder: str, overrides: dict[str, str] | None = None, skip=()) -> dict[str, str]:
    """Write the golden CSV files (with optional replaced tables) into ``folder``; returns table -> path."""
    os.makedirs(folder, exist_ok=True)
    paths = {}
    for table, text in {**GOLDEN_CSV, **(overrides or {})}.items():
        if table in skip:
            continue
        path = os.path.join(folder, f"{table}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[table] = path
    return paths


def add_rows(table: str, *lines: str) -> dict[str, str]:
    """An override that appends CSV lines to a golden table."""
    return {table: GOLDEN_CSV[table] + "".join(line + "\n" for line in lines)}
