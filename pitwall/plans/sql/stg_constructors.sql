SELECT constructorid, constructorref, name AS constructor_name, nationality, url
FROM constructors
