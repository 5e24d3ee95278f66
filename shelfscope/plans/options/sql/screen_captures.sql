SELECT DISTINCT * EXCLUDE (body), md5(body) AS dump,
    coalesce(contains(body, '장바구니 담기'), false) AS shows_cart,
    coalesce(contains(body, '구매하기'), false) AS shows_buy
FROM option_screens
