SELECT constructorstandingsid, raceid, constructorid, CAST(points AS DOUBLE) AS points,
       CAST(position AS INTEGER) AS constructor_position, CAST(positiontext AS VARCHAR) AS positiontext,
       CAST(wins AS INTEGER) AS wins
FROM constructor_standings
