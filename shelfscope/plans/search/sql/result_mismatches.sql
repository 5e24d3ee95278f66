SELECT * FROM result_places WHERE kind <> 'same'
