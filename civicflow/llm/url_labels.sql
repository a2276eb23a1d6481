-- Web addresses labelled by what their site is: 1 for gambling, pill shops, advertising trackers, quick money and adult
-- sites, 0 for ordinary pages. All are invented, on names reserved for examples. Each site name gives two addresses; schemes,
-- subdomains, endings and paths are dealt by a hash of the name, alike for both labels, so that only names tell them apart.
WITH names AS (
  SELECT 1 AS label, explode(split(trim('
    casino-royal online-casino casino-bonus casinowin luckycasino vegas-casino casino-live mobilecasino casino-vip
    jackpot-city mega-jackpot jackpotparty daily-jackpot free-slots slots-online luckyslots slot-machines bestslots
    poker-room online-poker pokerstake free-poker poker-bonus sport-bets best-bets betnow livebets free-bets bet-bonus
    betting-tips online-betting bettingodds roulette-live free-roulette bingo-cash free-bingo lottery-win lotto-winner
    big-win win-cash winmoney win-now instant-win free-spins bonus-spins free-money fast-cash cash-now easycash
    quick-loans payday-loans fastloans loans-online instant-loan get-rich richquick earn-money money-online crypto-profit
    bitcoin-profit crypto-doubler forex-profit forex-signals free-gift giftcards-free free-iphone prize-winner claim-prize
    cheap-pills pills-online buy-pills dietpills cheap-meds meds-online buymeds no-prescription-meds cheap-viagra
    viagra-online buy-viagra cialis-online buy-cialis weight-loss-pills fat-burner steroids-online buy-steroids
    ads-track ad-track ads-server adserver adclick click-ads clicktrack track-click pixel-track tracker-pixel pop-under
    popads pop-ads banner-ads adbanner bannerclick ad-exchange ads-network adnetwork retarget-ads traffic-exchange
    buy-traffic buy-followers cheap-followers buy-likes replica-watches cheap-replica replicabags cracked-software
    free-cracks keygen-download warez-download free-warez torrent-cracks hot-singles singles-tonight local-singles
    sexy-chat sex-cams live-sex sexvideos free-porn pornvideos porn-tube xxx-videos xxxtube adult-cams hotcams
    escort-girls adult-dating'), '\\s+')) AS name
  UNION ALL
  SELECT 0, explode(split(trim('
    news daily-news newsroom library city-library museum art-museum weather weather-station recipes bread-recipes kitchen
    gardening rose-garden university open-university courses travel-notes travel football-club football history
    local-history wiki theatre chess-school chess hospital childrens-hospital handbook letters nation northern station
    motion mathematics open-data cityhall townhall bicycle songs rivers teaching ensemble orchestra concert-hall piano
    guitar-lessons painting photography camera-club film-festival cinema books bookshop poetry publisher magazine journal
    science physics chemistry biology astronomy telescope geology maps atlas mountains hiking climbing camping forest
    wildlife birds bird-watching fishing sailing harbour railway trains tramway airport buses traffic-report roads bridge
    architecture housing tenants carpentry woodwork tools hardware electronics radio amateur-radio television software
    compiler python-notes database linux-users web-design typography printing paper pottery glass textiles knitting sewing
    fashion shoes bakery coffee tea-house vineyard cheese farmers-market farm tractor horses veterinary dogs cats pets
    school primary-school teachers students scholarship research institute academy philosophy religion church temple
    charity volunteers red-kettle fire-brigade police court law-review legal-aid tax-office pension insurance bank
    savings-bank economics statistics census election parliament council ministry embassy passport visa-office language
    dictionary grammar translation german-course french-course spanish-course handicrafts community neighbours allotments
    swimming athletics tennis basketball gymnastics running marathon cycling yoga nursing dentist pharmacy clinic
    medicine nutrition health-service safety environment climate energy solar water recycling other another together
    within without others thinking earth father mother brother further nothing something everything'), '\\s+'))
), dealt AS (
  SELECT label, name, xxhash64(name, copy) AS h FROM names LATERAL VIEW explode(array(1, 2)) copies AS copy WHERE name != ''
)
SELECT concat(
    elt(1 + pmod(h, 2), 'http', 'https'), '://',
    elt(1 + pmod(shiftrightunsigned(h, 3), 5), '', 'www.', 'm.', 'blog.', ''), name,
    elt(1 + pmod(shiftrightunsigned(h, 9), 3), '.example.com', '.example.net', '.example.org'),
    elt(1 + pmod(shiftrightunsigned(h, 15), 5), '/en/', '/de/', '/fr/', '/es/', '/'),
    pmod(shiftrightunsigned(h, 21), 10000),
    elt(1 + pmod(shiftrightunsigned(h, 35), 4), '', '.html', '/', '')) AS url,
  label, name
FROM dealt
