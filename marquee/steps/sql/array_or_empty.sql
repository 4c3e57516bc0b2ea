-- uses: project_lenient
SELECT file_name, genres, origin_countries, production_companies FROM project_lenient
