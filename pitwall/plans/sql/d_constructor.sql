SELECT constructorid AS constructor_id, constructorref AS constructor_ref, name AS constructor_name,
       nationality AS constructor_nationality, url AS constructor_url
FROM constructors
