SELECT * FROM requirements
