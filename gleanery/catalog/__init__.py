"""The five-table catalogue: projects with their files, keywords, persons and licences."""
